"""Break triage: assigning a probable root cause and an owner to each break."""
