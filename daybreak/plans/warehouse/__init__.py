"""SQL access to the stored tables by name."""
