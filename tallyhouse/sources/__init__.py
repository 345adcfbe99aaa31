"""Readers and writers for CSV directories, zipped workbooks and persisted tables."""
