"""End-to-end runs: full periods, single days, restarts and restatements."""
