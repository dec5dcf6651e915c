"""Reading inputs and persisting results."""
