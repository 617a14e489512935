"""Input tables and landing files."""
