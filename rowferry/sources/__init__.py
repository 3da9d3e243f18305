"""Readers for tables, CSV extracts, databases and migration rules."""
