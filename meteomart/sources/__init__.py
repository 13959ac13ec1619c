"""Readers for Parquet tables, labelled CSV, storage buckets and the archive API."""
