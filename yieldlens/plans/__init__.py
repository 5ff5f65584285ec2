"""Jobs that combine operators and write multiple tables."""
