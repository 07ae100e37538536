"""Readers: named Parquet tables, typed CSV and JSON, optional inputs."""
