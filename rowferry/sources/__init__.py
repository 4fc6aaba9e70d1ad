"""Readers for relational tables, landed CSV files and message topics."""
