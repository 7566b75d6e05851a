"""Readers for source tables in delimited files, columnar files and relational databases."""
