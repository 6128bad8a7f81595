"""Readers and writers: raw tables, landing folders, delivered files and stored tables."""
