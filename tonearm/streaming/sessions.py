"""Bursts of changes to an artist's records, kept up to date over arriving song rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.functions.values import present, utc_day
from tonearm.operators.joins import lookup_join
from tonearm.sinks.snapshots import SnapshotTable
from tonearm.sinks.tables import settled
from tonearm.streaming.running import file_watermarks, newest_per_file, start_batches

QUIET = "7 days"
SESSION_SCHEMA = "artist_id string, started_at timestamp, ended_at timestamp, n_rows bigint"


def merged_sessions(parts: DataFrame, quiet: str = QUIET) -> DataFrame:
    """Sessions (artist_id, started_at, ended_at, n_rows) joined where less than ``quiet`` lies between."""
    in_order = Window.partitionBy("artist_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("started_at") >= reached + F.expr(f"INTERVAL {quiet}"), F.lit(True))
    return (parts.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(in_order))
                 .groupBy("artist_id", "session")
                 .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                      F.sum("n_rows").alias("n_rows")).drop("session"))


def start_artist_sessions(stream: DataFrame, result_path: str, checkpoint: str, allowed_lateness: str = "1 day",
                          quiet: str = QUIET, trigger=None, name: str | None = None) -> StreamingQuery:
    """Each artist's sessions: changes without ``quiet``, at least a day, between two of them.

    Files must arrive in the order of their names. Rows older than the newest
    event of all earlier files less ``allowed_lateness`` take no part and are
    written to ``late``. Rows without an artist are left out.

    A session that no row in time can reach any more is written to ``closed``
    once. Only the open ones are read again, and they all lie within the last
    days before the watermark. Both are written per micro-batch, from what earlier
    ones left, so a micro-batch that is repeated after a stop changes nothing.
    """
    base = result_path.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files, opened = SnapshotTable(spark, f"{base}/files"), SnapshotTable(spark, f"{base}/open")
        newest = settled(newest_per_file(batch, files, batch_id), "newest-per-file")
        marks = settled(file_watermarks(newest, allowed_lateness), "file-watermarks")
        rows = lookup_join(batch.select("source_file", "line_no", "artist_id", "updated_at"), marks, "source_file")
        late = F.coalesce(F.col("updated_at") < F.col("watermark"), F.lit(False))
        rows.where(late).write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}")
        # Rows of one day always share a session, so a busy artist is a few rows a year.
        parts = (rows.where(~late & present("artist_id") & F.col("updated_at").isNotNull())
                     .groupBy("artist_id", utc_day("updated_at").alias("day"))
                     .agg(F.min("updated_at").alias("started_at"), F.max("updated_at").alias("ended_at"),
                          F.count("*").alias("n_rows")).drop("day"))
        before = opened.latest(before=batch_id)
        if before is not None:
            parts = parts.unionByName(opened.read(before))
        sessions = settled(merged_sessions(parts, quiet), "artist-sessions")
        # More rows of the newest file may come, so its own watermark is the bound.
        bound = marks.agg(F.max_by("watermark", "source_file").alias("bound")).first()[0]
        over = F.coalesce(F.col("ended_at") + F.expr(f"INTERVAL {quiet}") <= F.lit(bound), F.lit(False))
        sessions.where(over).write.mode("overwrite").parquet(f"{base}/closed/batch_id={batch_id}")
        opened.commit(sessions.where(~over), batch_id)
        files.commit(newest, batch_id)
    return start_batches(stream, checkpoint, on_batch, trigger, name)


def read_sessions(spark: SparkSession, result_path: str) -> DataFrame:
    """All sessions so far, those that may still grow included."""
    base = result_path.rstrip("/")
    still_open = SnapshotTable(spark, f"{base}/open").read()
    if still_open is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    closed = spark.read.schema(SESSION_SCHEMA).parquet(f"{base}/closed")
    return closed.select(*still_open.columns).unionByName(still_open)
