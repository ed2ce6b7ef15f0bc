"""Data quality: tests for every layer, record-level audits, and quarantine of invalid rows."""
