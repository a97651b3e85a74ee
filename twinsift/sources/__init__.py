"""Data sources and storage: Parquet datasets, stored tables and scratch space."""
