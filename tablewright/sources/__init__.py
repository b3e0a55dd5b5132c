"""Readers and writers for tables, delimited files, landing folders, web pages and databases."""
