"""Column expressions for numbers, timestamps, coordinates and text."""
