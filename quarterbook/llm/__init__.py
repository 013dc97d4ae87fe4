"""Operators that prepare a text corpus for training language models.

Each module implements one operator as DataFrame transformations; ``jobs`` applies them to the
tables in a data directory. The rest of the library does not depend on this package.

An operator reads only the specified columns, so other columns may have any name. Empty input
produces an empty result with the usual schema. Ids are passed through: null or duplicate ids do
not raise an error, and each docstring describes how such rows are handled.
"""
