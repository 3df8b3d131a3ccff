"""Readers for survey tables in files, streams and databases."""
