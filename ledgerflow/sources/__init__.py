"""Reading input tables and writing and reading the published datasets."""
