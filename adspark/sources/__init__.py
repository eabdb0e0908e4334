"""Reading landing tables and writing targets."""
