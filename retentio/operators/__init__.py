"""DataFrame -> DataFrame operators. Each takes column names, not table paths."""
