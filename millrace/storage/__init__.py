"""Storage for job output: write-once Parquet directories that are never overwritten or deleted."""
