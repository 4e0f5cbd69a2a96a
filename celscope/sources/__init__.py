"""Readers and writers for input tables, CSV files, the shared working directory and published outputs."""
