"""Tables of a corpus folder, and small tables given in code."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.sinks.tables import settled

# The ASCII white-space characters, which part words.
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few known rows, made by Spark itself from their JSON."""
    made = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(made))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words: runs of other characters than ``WHITE_SPACE``."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def sortable(rows: DataFrame) -> list[str]:
    """The columns that can be compared and hashed: all but those that hold maps or variants."""
    return [f.name for f in rows.schema.fields
            if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]


def row_hash(rows: DataFrame, id_col: str, seed: int = 0) -> Column:
    """A hash of the id, and of the other columns too, so that rows without an id or with the same one spread."""
    others = [F.col(f"`{c}`") for c in sortable(rows) if c != id_col]
    return F.xxhash64(F.lit(seed), F.col(f"`{id_col}`").cast("string"), *others)


def numbered(rows: DataFrame, name: str, label: str) -> DataFrame:
    """``rows``, written to the shared work folder, with ``name`` counting them from 0 without gaps."""
    made = settled(rows.withColumn("_place", F.monotonically_increasing_id()), label)
    task = F.shiftright("_place", 33)  # the upper bits tell which task wrote the row
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = made.groupBy(task.alias("_task")).agg(F.count("*").alias("rows")).select(
        "_task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return made.join(F.broadcast(starts), task == F.col("_task")).select(  # one row for each task
        *(F.col(f"`{c}`") for c in rows.columns), place.alias(name))
