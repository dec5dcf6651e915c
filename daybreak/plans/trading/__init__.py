"""Trade processing, and the positions and cash derived from trades."""
