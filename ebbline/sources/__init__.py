"""Reading inputs and saving results."""
