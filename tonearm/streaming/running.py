"""Running catalogue results over arriving song rows.

Each ``start_*`` function takes a streaming DataFrame of raw song rows (see
``streaming.sources.read_song_stream``), a result folder and a checkpoint
folder, and starts a Structured Streaming query. Progress and aggregation
state live in the checkpoint folder, so a query restarted after a stop
resumes after the last committed micro-batch: no row is lost or counted
twice. After each micro-batch the result folder gets a new committed
version (``sinks.snapshots.SnapshotTable``); ``read_result`` returns the
newest. Results that grow with the input, such as word counts, are keyed
tables (``sinks.tables.merge_keyed``) in which a micro-batch only replaces the
partitions of the rows that changed; ``read_keyed_result`` returns those. Once every row has
arrived, each result equals its batch query over the whole table.

State is kept by Spark's own stateful operators: counts per key, and the
keys already seen for distinct counts. ``trigger`` defaults to processing
what is available and stopping; pass ``{"processingTime": "1 minute"}`` for
a query that keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tonearm.functions.text import STOP_WORDS
from tonearm.functions.values import present, utc_day
from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import top_k
from tonearm.plans import catalogue
from tonearm.sinks.snapshots import SnapshotTable
from tonearm.sinks.tables import merge_keyed, read_keyed
from tonearm.sources.typed import load_songs_typed, typed_songs

CATCH_UP = {"availableNow": True}


def _start(df: DataFrame, mode: str, checkpoint: str, on_batch, trigger,
           name: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(on_batch).trigger(**(trigger or CATCH_UP)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_batches(stream: DataFrame, checkpoint: str, on_batch, trigger=None,
                  name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` to ``on_batch(batch, batch_id)``."""
    return _start(stream, "append", checkpoint, on_batch, trigger, name)


def _publish(result_path: str, shape=None):
    """A micro-batch handler that commits the batch (reshaped) as a version."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(batch.sparkSession, result_path)
        table.commit(shape(batch) if shape else batch, batch_id)
    return on_batch


def _upsert(table_path: str, key: str):
    """A micro-batch handler that replaces the rows of the batch's keys."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, table_path, key)
    return on_batch


def read_keyed_result(spark: SparkSession, table_path: str) -> DataFrame | None:
    """All rows of a running result that is kept by key."""
    return read_keyed(spark, table_path)


def read_result(spark: SparkSession, result_path: str) -> DataFrame | None:
    """The newest committed version of a running result."""
    return SnapshotTable(spark, result_path).read()


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                 trigger=None, name: str | None = None) -> StreamingQuery:
    """Append every arriving row, typed, to the typed song table.

    The file sink's own log makes each micro-batch appear exactly once.
    """
    writer = (load_songs_typed(stream).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)))
    if name:
        writer = writer.queryName(name)
    return writer.start(table_path)


def start_key_counts(stream: DataFrame, result_path: str, checkpoint: str,
                     bound: float = catalogue.CONFIDENCE_BOUND, trigger=None,
                     name: str | None = None) -> StreamingQuery:
    """Running rows per key with confidence above ``bound``."""
    counts = catalogue.key_counts(typed_songs(stream), bound)
    return _start(counts, "complete", checkpoint, _publish(result_path), trigger, name)


def start_title_word_counts(stream: DataFrame, result_path: str, checkpoint: str,
                            stop_words=STOP_WORDS, trigger=None,
                            name: str | None = None) -> StreamingQuery:
    """Running occurrences of every title word outside the stop list, by word."""
    counts = catalogue.title_word_counts(typed_songs(stream), stop_words)
    return _start(counts, "update", checkpoint, _upsert(result_path, "word"), trigger, name)


def start_top_title_words(stream: DataFrame, result_path: str, checkpoint: str,
                          k: int = catalogue.DEFAULT_K, stop_words=STOP_WORDS,
                          trigger=None, name: str | None = None) -> StreamingQuery:
    """Running top-k title words, ties by ascending word."""
    counts = catalogue.title_word_counts(typed_songs(stream), stop_words)

    def shape(batch: DataFrame) -> DataFrame:
        return top_k(batch, "n_occurrences", "word", k)
    return _start(counts, "complete", checkpoint, _publish(result_path, shape), trigger, name)


def _id_facts(songs: DataFrame) -> DataFrame:
    """(kind, id) facts: the track, the artist and the album of each row."""
    album = F.when(present("artist_id") & present("album"),
                   F.to_json(F.struct("artist_id", "album")))
    facts = F.array(
        F.struct(F.lit("n_songs").alias("kind"),
                 F.when(present("track_id"), F.col("track_id")).alias("id")),
        F.struct(F.lit("n_artists").alias("kind"),
                 F.when(present("artist_id"), F.col("artist_id")).alias("id")),
        F.struct(F.lit("n_albums").alias("kind"), album.alias("id")))
    return songs.select(F.explode(facts).alias("_f")).select("_f.kind", "_f.id") \
                .where(F.col("id").isNotNull())


def _one_count_row(batch: DataFrame) -> DataFrame:
    return batch.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))),
                                  F.lit(0)).cast("bigint").alias(k)
                       for k in ("n_songs", "n_artists", "n_albums")])


def start_distinct_counts(stream: DataFrame, result_path: str, checkpoint: str,
                          trigger=None, name: str | None = None) -> StreamingQuery:
    """Running distinct songs, artists and albums.

    Each id is kept once in the de-duplication state; the counts of new ids
    are then kept per kind.
    """
    counts = (_id_facts(stream).dropDuplicates(["kind", "id"])
                               .groupBy("kind").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, "complete", checkpoint, _publish(result_path, _one_count_row),
                  trigger, name)


def start_daily_update_counts(stream: DataFrame, result_path: str, checkpoint: str,
                              trigger=None, name: str | None = None) -> list[StreamingQuery]:
    """Running rows and distinct tracks per UTC event day.

    No watermark is set: a late row still counts in its own day. Rows per
    day and distinct tracks per day are two queries over the same stream
    (a row count cannot share a de-duplicated input); ``read_daily_counts``
    joins their newest results.
    """
    days = stream.select(utc_day("updated_at").alias("day"), "track_id")
    rows = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    tracks = (days.where(present("track_id")).dropDuplicates(["day", "track_id"])
                  .groupBy("day").agg(F.count(F.lit(1)).alias("n_tracks")))
    base = result_path.rstrip("/")
    cp = checkpoint.rstrip("/")
    return [
        _start(rows, "complete", f"{cp}/rows", _publish(f"{base}/rows"), trigger,
               name and f"{name}_rows"),
        _start(tracks, "complete", f"{cp}/tracks", _publish(f"{base}/tracks"), trigger,
               name and f"{name}_tracks"),
    ]


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame | None:
    base = result_path.rstrip("/")
    rows, tracks = read_result(spark, f"{base}/rows"), read_result(spark, f"{base}/tracks")
    if rows is None:
        return None
    if tracks is None:
        return rows.select("day", "n_rows", F.lit(0).cast("bigint").alias("n_tracks"))
    return (rows.join(tracks, "day", "left")
                .select("day", "n_rows", F.coalesce("n_tracks", F.lit(0)).alias("n_tracks")))


def start_artist_latest_hotness(stream: DataFrame, table_path: str, checkpoint: str,
                                trigger=None, name: str | None = None) -> StreamingQuery:
    """Keep each artist's newest valid hotness in an artist table.

    The newest row is the one with the greatest ``updated_at``, then source
    file, then line number, so a late row never replaces a newer value.
    Each micro-batch upserts the artists whose value changed.
    """
    songs = typed_songs(stream).where(present("artist_id") & F.col("artist_hotness").isNotNull())
    order = F.struct("updated_at", "source_file", "line_no")
    latest = (songs.groupBy("artist_id")
                   .agg(F.max_by(F.struct("artist_hotness", "updated_at"), order).alias("_v"))
                   .select("artist_id", "_v.artist_hotness", "_v.updated_at"))
    return _start(latest, "update", checkpoint, _upsert(table_path, "artist_id"), trigger, name)


def newest_per_file(batch: DataFrame, files: SnapshotTable, batch_id: int) -> DataFrame:
    """(source_file, newest): each file's newest event time in this and earlier micro-batches."""
    arrived = batch.groupBy("source_file").agg(F.max("updated_at").alias("newest"))
    previous = files.latest(before=batch_id)
    if previous is None:
        return arrived
    return (arrived.unionByName(files.read(previous))
                   .groupBy("source_file").agg(F.max("newest").alias("newest")))


def file_watermarks(newest: DataFrame, allowed_lateness: str) -> DataFrame:
    """(source_file, watermark): the newest event time of all earlier files less the lateness."""
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("source_file", (F.max("newest").over(earlier)
                                         - F.expr(f"INTERVAL {allowed_lateness}")).alias("watermark"))


def start_late_row_alerts(stream: DataFrame, alerts_path: str, checkpoint: str,
                          allowed_lateness: str = "1 day", trigger=None,
                          name: str | None = None) -> StreamingQuery:
    """Alert on arriving rows that are later than a one-day watermark allows.

    A row's watermark is the newest ``updated_at`` of all delivered files
    before its own (in file-name order) less ``allowed_lateness``; late rows
    of each micro-batch are written to ``alerts_path/batch_id=<id>``
    (source_file, line_no, track_id, updated_at, watermark). The newest
    event time per file is kept as a committed snapshot (one row per file)
    under ``alerts_path/_files``, so a retried micro-batch sees the same
    state and rewrites the same alerts. With deliveries arriving in file
    order, the alerts add up to the batch ``late_row_report``.
    """
    base = alerts_path.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        files = SnapshotTable(batch.sparkSession, f"{base}/_files")
        arrived = newest_per_file(batch, files, batch_id)
        marks = file_watermarks(arrived, allowed_lateness)
        rows = batch.select("source_file", "line_no", "track_id", "updated_at")
        late = (lookup_join(rows, marks, "source_file")
                .where(F.col("updated_at") < F.col("watermark")))
        late.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")
        files.commit(arrived, batch_id)
    return _start(stream, "append", checkpoint, on_batch, trigger, name)


def read_late_row_alerts(spark: SparkSession, alerts_path: str) -> DataFrame | None:
    """All alerts written so far, with the micro-batch that raised each."""
    try:
        return spark.read.parquet(alerts_path)
    except AnalysisException:
        return None
