"""Readers for the catalogue's raw tables.

A catalogue folder holds one Parquet table per input:

- ``song_info``: one row per delivered track line, every measure as text.
- ``artist_terms``: one row per (artist, genre tag) line, values as text.
- ``song_lines`` and ``term_lines``: the physical lines of newly delivered
  delimited files, one row per (file, line number).

Each table is read with a fixed schema, so a delivery cannot change a
column's type and no file footer is sampled to infer one. Readers only
declare the scan; column pruning and filter pushdown are left to
Catalyst, so a query that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

SONG_TABLE = "song_info"
TERM_TABLE = "artist_terms"
SONG_LINES_TABLE = "song_lines"
TERM_LINES_TABLE = "term_lines"


# Raw song rows as delivered: every field text, plus delivery bookkeeping.
SONG_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (
        "track_id", "song_id", "artist_id", "artist_name", "artist_familiarity",
        "artist_hotness", "album", "title", "year", "duration", "loudness", "tempo",
        "key", "key_confidence", "mode", "time_signature", "song_hotness", "source_file")]
    + [StructField("line_no", LongType()), StructField("updated_at", TimestampType())]
)

# Raw tag rows: every field text.
TERM_SCHEMA = StructType([StructField(name, StringType()) for name in (
    "artist_id", "term", "term_freq", "term_weight")])

# Physical lines of delivered files.
LINES_SCHEMA = StructType([StructField("file_name", StringType()),
                           StructField("line_no", LongType()),
                           StructField("line", StringType())])

SCHEMAS = {SONG_TABLE: SONG_SCHEMA, TERM_TABLE: TERM_SCHEMA,
           SONG_LINES_TABLE: LINES_SCHEMA, TERM_LINES_TABLE: LINES_SCHEMA}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of a catalogue folder, read with its fixed
    schema (no footer sampling; columns the table lacks read as NULL)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_song_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SONG_TABLE)


def read_term_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TERM_TABLE)


def read_song_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SONG_LINES_TABLE)


def read_term_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TERM_LINES_TABLE)
