"""Song deliveries read as a stream.

New delivery files (Parquet, one or more per delivered source file) land in
a folder; the stream picks them up in arrival order, a bounded number of
files per micro-batch, always with the fixed raw schema so a malformed
delivery cannot change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonearm.sources.tables import LINES_SCHEMA, SONG_SCHEMA as RAW_SONG_SCHEMA


def read_song_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of raw song rows from the delivery folder."""
    return (spark.readStream.schema(RAW_SONG_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(path))


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of the staged lines of delivered text files."""
    return (spark.readStream.schema(LINES_SCHEMA)
                 .option("maxFilesPerTrigger", files_per_batch)
                 .parquet(path))
