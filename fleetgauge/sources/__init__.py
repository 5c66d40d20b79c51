"""Data sources and sinks: input datasets, streams and published tables."""
