"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.

Unless documented otherwise, an operator returns its input rows with additional columns. An input column
with the same name as an output column is replaced; all others pass through regardless of their names.
"""
