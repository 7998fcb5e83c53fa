"""Operators for preparing text corpora: counting, cleaning, de-duplication, scoring, sharding."""
