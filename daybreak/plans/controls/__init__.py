"""Recurring control queries."""
