"""Readers and writers for input tables, stored tables, the catalog and relational databases."""
