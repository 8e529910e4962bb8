"""Readers and writers: Parquet, CSV and Avro tables, result export, ingestion."""
