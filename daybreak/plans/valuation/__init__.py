"""Net asset values, unit prices and client holdings."""
