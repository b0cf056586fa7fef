"""Column functions: time arithmetic, polygon geometry and message text."""
