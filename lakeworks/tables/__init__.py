"""Versioned Parquet tables with an audit history, and the maintenance jobs that run on them."""
