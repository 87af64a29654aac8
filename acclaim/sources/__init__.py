"""Readers for input tables and raw JSON files, and writers for results."""
