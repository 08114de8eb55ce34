"""Reusable DataFrame -> DataFrame operators that take column names."""
