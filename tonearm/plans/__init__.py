"""Catalogue queries, and jobs that run them over a folder of tables."""
