"""Readers and writers for input tables, CSV and JSON files, databases and stored tables."""
