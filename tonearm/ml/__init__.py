"""Spark ML models trained on catalogue rows."""
