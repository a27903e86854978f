"""Operators for preparing text and vectors as training data.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
