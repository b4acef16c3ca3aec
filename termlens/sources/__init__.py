"""Readers for input files and tables, and the store for output tables."""
