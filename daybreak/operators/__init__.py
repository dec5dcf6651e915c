"""Business logic as DataFrame transformations that process multiple days at once."""
