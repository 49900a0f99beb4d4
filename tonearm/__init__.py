"""Batch and streaming analytics over music-catalogue deliveries, built on Spark.

The package reads delivered track and artist-tag rows, types and cleans them
cell by cell, and answers catalogue questions (distinct counts, rankings,
genre statistics, title-word statistics, data-quality reports, models) as
lazy DataFrames that Spark plans and runs at cluster scale.

Layout:

- ``functions``: column expressions (value validation, title tokenizing,
  result formatting).
- ``sources``: readers for the raw tables and delivered delimited files, and
  the typing/cleaning steps.
- ``sinks``: writers for result folders and tables.
- ``operators``: reusable relational building blocks (rankings, weighted
  joins, connected components, sketches, set similarity).
- ``plans``: the catalogue queries themselves, and the jobs that run them
  over a folder of tables.
- ``streaming``: Structured Streaming versions of the running results.
- ``ml``: Spark ML models over the catalogue.
"""

__version__ = "0.1.0"
