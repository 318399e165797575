"""Readers: raw tables, landed files, databases and in-memory records."""
