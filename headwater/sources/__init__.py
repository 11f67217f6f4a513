"""Readers and writers for input tables, CSV and JSON files, batch tables and the scheduler."""
