"""Text corpus preprocessing for language model training.

Each operator is a function over DataFrames; ``queries`` connects them to a directory of tables.
Operators read only the columns they reference, so extra input columns never cause conflicts,
regardless of their names.
"""
