"""Readers and writers: files, catalog tables and JDBC databases."""
