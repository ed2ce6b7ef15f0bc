"""Pipelines that write output: single-mart refreshes, full warehouse builds and tests, and end-to-end runs."""
