"""Raw data ingestion from Parquet tables, CSV files and CSV extracts delivered line by line."""
