"""Data quality checks and reconciliations for issues the loads and marts would silently ignore."""
