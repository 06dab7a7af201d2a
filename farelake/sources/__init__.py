"""Data sources and sinks: schemas, input files and stored tables."""
