"""Exact aggregates used across the catalogue queries.

All of them are hash aggregates with a partial (map-side) phase, so a key
that holds a third of all rows is reduced inside each task before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct value combinations of ``cols``."""
    return df.select(*cols).distinct()


def count_distinct(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """One row: the number of distinct non-null combinations of ``cols``."""
    return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias(name))


def count_by(df: DataFrame, key: str | list[str], name: str) -> DataFrame:
    """Rows per key, duplicates included."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_by(df: DataFrame, key: str | list[str], value: str,
                      name: str) -> DataFrame:
    """Distinct non-null values of ``value`` per key.

    Written as a de-duplication on (key, value) followed by a count, so the
    first shuffle is on both columns and a hot key is spread over tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def mean_by(df: DataFrame, key: str, value: str, rows_name: str, name: str) -> DataFrame:
    """Rows and double-precision mean of ``value`` per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(rows_name),
                               F.avg(F.col(value).cast("double")).alias(name))
