"""Training data preparation for language models: filtering, deduplication, search and encoding.

The rest of the library does not depend on this subpackage.

Operators that add columns preserve all other input columns, regardless of their names. An input
column with the same name as an added column is overwritten.
"""
