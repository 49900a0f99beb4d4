"""Arriving songs joined with arriving genre terms, whichever comes first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tonearm.functions.values import present
from tonearm.sources.delimited import parse_song_lines, parse_term_lines
from tonearm.sources.typed import term_pairs
from tonearm.streaming.running import start_batches

SONGS = "track_id string, artist_id string"
TAGS = "artist_id string, term string"
TAGGED = "track_id string, artist_id string, term string"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that micro-batches before this one stored at ``path``."""
    try:
        stored = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("batch_id") < batch_id).drop("batch_id")


def start_tagged_songs(song_lines: DataFrame, term_lines: DataFrame, known_terms: DataFrame, result_path: str,
                       checkpoint: str, trigger=None, name: str | None = None) -> StreamingQuery:
    """Keep every distinct (track_id, artist_id, term) of delivered songs and tags.

    Both streams hold lines of delivered files, each file's lines in one
    micro-batch; ``known_terms`` are tag rows known from the start, the same ones
    after a restart. A song waits for its artist's tags however late they come,
    so all songs and tags seen are kept, as two narrow tables.

    A micro-batch joins its new songs with all tags, and its new tags with the
    songs from before. That gives each row once, without a look at the result.
    What it stores lies in folders of its own number and is made of earlier ones
    only, so one that is repeated after a stop replaces what it wrote. An artist
    with a large part of all songs is split by adaptive execution.
    """
    base = result_path.rstrip("/")
    lines = song_lines.withColumn("kind", F.lit("song")).unionByName(
        term_lines.withColumn("kind", F.lit("term")))
    known = term_pairs(known_terms)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(table: str, rows: DataFrame, schema: str) -> DataFrame:
            path = f"{base}/{table}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(schema).parquet(path)

        songs = _earlier(spark, f"{base}/songs", SONGS, batch_id)
        tags = _earlier(spark, f"{base}/tags", TAGS, batch_id).union(known.distinct())
        arrived = parse_song_lines(batch.where("kind = 'song'")).select("track_id", "artist_id")
        arrived = arrived.where(present("track_id") & present("artist_id")).distinct()
        new_songs = stored("songs", arrived.join(songs, ["track_id", "artist_id"], "left_anti"), SONGS)
        arrived = term_pairs(parse_term_lines(batch.where("kind = 'term'"))).distinct()
        new_tags = stored("tags", arrived.join(tags, ["artist_id", "term"], "left_anti"), TAGS)
        found = new_songs.join(tags.union(new_tags), "artist_id").unionByName(songs.join(new_tags, "artist_id"))
        stored("tagged", found.select("track_id", "artist_id", "term"), TAGGED)
    return start_batches(lines, checkpoint, on_batch, trigger, name)


def read_tagged_songs(spark: SparkSession, result_path: str) -> DataFrame:
    """All songs with their terms so far."""
    try:
        return spark.read.schema(TAGGED).parquet(f"{result_path.rstrip('/')}/tagged").select(
            "track_id", "artist_id", "term")
    except AnalysisException:
        return spark.createDataFrame([], TAGGED)
