"""Audit reports that show where a replication drops, duplicates or corrupts rows."""
