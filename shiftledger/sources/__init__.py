"""Readers and writers for Parquet inputs, stored tables, monthly extracts and databases."""
