"""Readers and writers: input tables, the warehouse, uploads and databases."""
