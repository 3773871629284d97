"""DataFrame -> DataFrame analytics over the stored history tables."""
