"""Readers for raw files and stored tables, and writers for tables and databases."""
