"""Operators that turn a raw corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Mixing and sharding
also require a `source` column. Nothing else in rowferry depends on this subpackage.
"""
