"""Reusable relational building blocks over any columns."""
