"""Generic DataFrame transformations with no rate- or indicator-specific logic.

All are designed for skewed data, where a single key may account for a large share of the rows.
"""
