"""Data quality checks on the raw tables, and reconciliations of what the reports exclude or double-count."""
