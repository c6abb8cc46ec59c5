"""Generic, domain-independent DataFrame operators.

All operators are designed for skewed data, where a single key may account for a large fraction of the rows.
"""
