"""Break resolution and open-break tracking."""
