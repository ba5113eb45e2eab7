"""Readers: stored tables, landed JSON history files, and recorded API responses."""
