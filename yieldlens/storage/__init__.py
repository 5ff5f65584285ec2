"""Storage for results, incrementally maintained tables and intermediate data."""
