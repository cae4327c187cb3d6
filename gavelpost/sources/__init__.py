"""Ingestion of the application's tables from Parquet folders, SQL databases and text dumps."""
