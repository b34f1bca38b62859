"""Readers and writers for tables, text files, stored indexes and their interchange formats."""
