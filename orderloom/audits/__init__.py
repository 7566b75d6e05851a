"""Data quality audits for source tables: profiling, key checks and reconciliation."""
