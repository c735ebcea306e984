"""Readers and writers for raw data directories, the warehouse, CSV files and the weather API."""
