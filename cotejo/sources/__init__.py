"""Readers for tables, document folders and the dictionary."""
