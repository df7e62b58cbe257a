"""Sinks: Parquet tables, JDBC tables and published views."""
