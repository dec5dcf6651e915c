"""Data-quality checks and scores."""
