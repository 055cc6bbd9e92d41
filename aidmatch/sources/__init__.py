"""Readers and writers: input tables, CSV files, catalog tables and stored indexes."""
