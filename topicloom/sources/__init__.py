"""Readers and writers for input tables, CSV dumps, stop lists, models and exports."""
