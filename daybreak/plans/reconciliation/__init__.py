"""Position and cash reconciliation."""
