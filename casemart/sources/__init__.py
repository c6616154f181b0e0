"""Readers for extracts and delivered files."""
