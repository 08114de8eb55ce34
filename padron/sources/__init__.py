"""Readers for the raw record tables and for raw source files."""
