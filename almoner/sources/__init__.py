"""Readers and writers for tables, delimited files, archives, bank feed files and databases."""
