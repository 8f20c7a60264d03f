"""Warehouse integrity checks, and profiling and reconciliation of source data."""
