"""Mean of a per-entity measure over a many-to-many link table.

Given link rows (entity, group), repeats kept, and measure rows
(entity, value), the mean per group is taken over the full join: every link
row paired with every measure row of its entity. The join is never
materialized. Measure rows are first reduced to one (sum, count) row per
entity, then each link row contributes its entity's sum and count:

    mean(group) = sum over links of sum(entity) / sum over links of count(entity)

This keeps the exact weighting of the full join while the join input shrinks
to one row per entity, so an entity with many measure rows causes no fan-out
or skew. The reduced side grows with the number of entities, so no broadcast
is forced; adaptive execution broadcasts it only when its measured size is
under the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_group_mean(links: DataFrame, measures: DataFrame, entity: str,
                        group: str, value: str, mean_name: str = "mean",
                        rows_name: str = "n_rows") -> DataFrame:
    """Per group: joined row count and mean of ``value`` over joined rows."""
    per_entity = measures.groupBy(entity).agg(
        F.sum(F.col(value).cast("double")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    joined = links.select(entity, group).join(per_entity, entity, "inner")
    return joined.groupBy(group).agg(
        F.sum("_n").alias(rows_name),
        (F.sum("_sum") / F.sum("_n")).alias(mean_name))
