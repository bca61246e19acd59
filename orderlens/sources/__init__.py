"""Readers and writers for folders, CSV files, the catalog and SQL databases."""
