"""Row filters over any column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def above_threshold(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``bound``.

    The bound is first cast to the column's own type, so a 32-bit float
    column compares with the 32-bit value of the bound: a cell of exactly
    0.7 does not pass 0.7, and a cell of 0.8 does not pass 0.8.
    """
    kind = df.schema[column].dataType
    return df.where(F.col(column) > F.lit(bound).cast(kind))
