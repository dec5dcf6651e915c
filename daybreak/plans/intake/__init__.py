"""Validation and loading of delivered files."""
