"""Declared schemas and readers for the operator's tables, CSV exports and landed trip files."""
