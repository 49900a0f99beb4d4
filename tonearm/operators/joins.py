"""Joins of a large table with a lookup table whose size is checked first.

A per-file or per-key lookup (one row per delivered file, say) is usually
tiny, while the large side may hold a third of its rows under one key. A
shuffle join would then send that third to one task; broadcasting the
lookup keeps the large side where it is. The lookup's size in bytes is
measured before it is broadcast, and above ``max_bytes`` the join falls back
to a shuffle join, where adaptive execution splits skewed partitions. The
lookup is written to the shared work folder first, so measuring it does not
compute it a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonearm.sinks.tables import settled

# Lookups up to this many bytes in memory are broadcast.
MAX_BROADCAST_BYTES = 32 << 20


def _bytes_of(field: T.StructField) -> Column:
    """Bytes that a column's value takes in a row, roughly and at least."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.lit(16) + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                         T.DoubleType, T.BooleanType, T.DateType, T.TimestampType)):
        return F.lit(8)
    return F.lit(32) + 2 * F.coalesce(F.length(F.to_json(F.struct(column))), F.lit(0))


def table_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in memory, measured by Spark."""
    row = sum((_bytes_of(f) for f in df.schema.fields), F.lit(32))
    return df.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]


def lookup_join(large: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``large`` joined with ``lookup``, broadcasting ``lookup`` only when its
    rows take at most ``max_bytes``."""
    lookup = settled(lookup, "lookup")
    side = F.broadcast(lookup) if table_bytes(lookup) <= max_bytes else lookup
    return large.join(side, on, how)
