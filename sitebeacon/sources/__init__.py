"""Reading the source tables and publishing output tables."""
