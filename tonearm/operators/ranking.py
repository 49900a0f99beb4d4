"""Rankings: global top-k, top-k with ties, and top-k within groups.

Ties are always broken by ascending key so results repeat exactly.

Plans: a global top-k is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject`` (each task keeps its own k best rows and one task
merges them; no global sort). Rankings with ties and rankings per group use a
window with a rank filter, which Spark runs with a partial
``WindowGroupLimit`` before the shuffle, so even a group holding a third of
all rows sends at most k rows per task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, key: str | list[str]) -> list[Column]:
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc()] + [F.col(k).asc() for k in keys]


def top_k(df: DataFrame, measure: str, key: str | list[str], k: int = 5,
          position: str = "position") -> DataFrame:
    """The k rows with the highest ``measure``, ties by ascending ``key``.

    Adds a 1-based int ``position`` column first. The window that numbers
    the rows runs after the limit, over at most k rows.
    """
    order = _order(measure, key)
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *df.columns)


def top_k_with_ties(df: DataFrame, measure: str, key: str, k: int = 5,
                    rank: str = "rank") -> DataFrame:
    """Rows whose rank is at most k, where rank is 1 plus the number of rows
    with a strictly higher ``measure`` (gaps after ties).

    A row's rank is at most k exactly when its value is at least the k-th
    largest value (counting repeats), and the rows above any such value all
    lie among the k largest. So the k largest values (a bounded top-k) give
    a lookup of at most k (value, rank) rows, and a broadcast join with it
    selects and ranks the rows in parallel: however many rows tie at the
    cut, none of them has to pass through a single task.
    """
    best = df.where(F.col(measure).isNotNull()).orderBy(F.col(measure).desc()).limit(k)
    per_value = best.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(
        measure, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias(rank))
    ranked = df.join(F.broadcast(ranks), measure)
    return ranked.select(*df.columns, rank).orderBy(*_order(measure, key))


def top_k_per_group(df: DataFrame, group: str | list[str], measure: str,
                    key: str | list[str], k: int,
                    position: str = "position") -> DataFrame:
    """Each group's k rows with the highest ``measure``, ties by ``key``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(measure, key))
    numbered = df.withColumn(position, F.row_number().over(w))
    others = [c for c in df.columns if c not in groups]
    return numbered.where(F.col(position) <= k).select(*groups, position, *others)
