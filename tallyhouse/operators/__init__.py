"""Table-agnostic DataFrame operators that take column names as arguments.

The underscore prefix is reserved for temporary columns, so input columns should not use it.
"""
