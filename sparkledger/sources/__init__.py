"""Readers: typed rows from the raw tables, and scans of real files."""
