"""Read input tables and raw files, and publish results."""
