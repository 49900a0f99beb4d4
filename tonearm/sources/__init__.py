"""Readers for raw catalogue tables and delivered files, and typing of rows."""
