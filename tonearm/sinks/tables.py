"""Writers for Parquet tables, and tables with one row per key kept up to date.

A keyed table is partitioned by a hash of its key. Merging rows into it reads
only the partitions that their keys fall in, and replaces these with Spark's
dynamic partition overwrite. A merge that stopped half-way is mended by doing it
again, so merges should give the same result when repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tonearm.session import fresh_work_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a Parquet table at ``path``; refuses to replace by default."""
    df.write.mode(mode).parquet(path)
    return path


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage as ``checkpoint()`` does and survives lost executors.
    The reread table also has true sizes: a checkpointed DataFrame keeps the
    planner's estimate, and in an iterative job the estimates of one round's
    joins multiply into those of the next.
    """
    spark = df.sparkSession
    path = write_table(df, fresh_work_dir(spark, label))
    return spark.read.schema(df.schema).parquet(path)


# Partitions of a new keyed table; large ones should get one for every few hundred MB.
PARTITIONS = 16
_PART = "key_part"


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the keyed table at ``path``, or None before its first row."""
    stored = _stored(spark, path)
    return stored and stored.drop(_PART)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_keyed(rows: DataFrame, path: str, key: str, partitions: int = PARTITIONS,
                combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge ``rows``, one per ``key``, into the keyed table at ``path``.

    They replace stored rows with their keys, unless ``combine`` makes one row
    per key of the stored and the arriving ones. ``partitions`` counts for a new
    table; each partition's name tells a stored one's number.
    """
    spark = rows.sparkSession
    stored = _stored(spark, path)
    if stored is not None:
        partitions = int(stored.select(_PART).first()[0].split("-of-")[1])
    part = F.concat(F.pmod(F.xxhash64(key), F.lit(partitions)), F.lit(f"-of-{partitions}"))
    arriving = settled(rows, "arriving-rows")
    touched = [r[0] for r in arriving.select(part).distinct().collect()]  # ``partitions`` at most
    if not touched:
        return
    merged = arriving
    if stored is not None:
        old = stored.where(F.col(_PART).isin(touched)).drop(_PART)
        merged = combine(old, arriving) if combine else old.join(
            arriving.select(key), key, "left_anti").unionByName(arriving)
        # The merge reads what the write replaces, so its result is put aside first.
        merged = settled(merged, "merged-rows")
    (merged.withColumn(_PART, part).hint("rebalance", _PART).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(path))
