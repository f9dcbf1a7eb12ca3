"""Sinks: the versioned Parquet warehouse, CSV exports and JDBC tables."""
