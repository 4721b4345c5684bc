"""Operators for preparing text corpora at scale: deduplication, sharding, tokens, scoring.

Every operator takes a DataFrame and names its id and text columns, so a table may carry
any other columns under any name. ``queries`` applies each one to a folder of tables.
"""
