"""Pipelines that load the source tables into the nested order table and related tables."""
