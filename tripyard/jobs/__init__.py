"""Batch jobs that change stored data or write files."""
