"""Readers and writers for input tables, text and CSV files, and incrementally updated batch tables."""
