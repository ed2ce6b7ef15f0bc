"""Monitors for issues that fixed data quality tests miss: stale sources, volume anomalies and revenue anomalies."""
