"""Data sources and sinks: extract files, the warehouse, CSV exports and databases."""
