"""Prices, exchange rates and security attributes."""
