"""Data quality checks for the sources, cross-system consistency, and the warehouse."""
