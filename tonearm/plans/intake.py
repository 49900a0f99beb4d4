"""Taking in delivered song files, and recordings that they repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.sources.delimited import SONG_FILE_FIELDS
from tonearm.sources.typed import typed_songs

# Seconds by which two durations of one recording may differ.
DURATION_GAP = 2.0


def judged_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, line_no, line) with their ``fields`` and ``fate``.

    The first that applies: ``header`` (line 1, whatever it says), ``blank``,
    ``wrong_width``, ``no_id`` (empty track or artist id) or ``loaded``.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    fields = F.split(text, ";", -1)
    ids = [F.get("fields", F.lit(SONG_FILE_FIELDS.index(c))) == "" for c in ("track_id", "artist_id")]
    fate = (F.when(F.col("line_no") == 1, "header").when(F.col("text") == "", "blank")
             .when(F.size("fields") != len(SONG_FILE_FIELDS), "wrong_width")
             .when(ids[0] | ids[1], "no_id").otherwise("loaded"))
    return lines.select("file_name", "line_no", text.alias("text"),
                        fields.alias("fields")).withColumn("fate", fate)


def loaded_songs(judged: DataFrame) -> DataFrame:
    """The good lines as typed song rows with their file and line."""
    columns = [F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(SONG_FILE_FIELDS)]
    good = judged.where("fate = 'loaded'").select(F.col("file_name").alias("source_file"), "line_no",
                                                  *columns)
    return typed_songs(good)


def quarantined_lines(judged: DataFrame) -> DataFrame:
    """Lines that look like data but can't be loaded, with the reason."""
    return judged.where("fate IN ('wrong_width', 'no_id')").select(
        "file_name", "line_no", "text", F.col("fate").alias("reason"))


def intake_counts(judged: DataFrame) -> DataFrame:
    """Per file: all lines, and the lines of each fate but the header."""
    return judged.groupBy("file_name").agg(F.count("*").alias("n_lines"), *(
        F.count_if(F.col("fate") == fate).alias(f"n_{fate}")
        for fate in ("blank", "wrong_width", "no_id", "loaded")))


def duplicate_recordings(tracks: DataFrame) -> DataFrame:
    """Tracks of one artist with the same title and nearly the same duration.

    ``tracks`` holds one typed row per track. Titles are compared by their
    letters and digits, upper-cased. Sorted by duration, a recording goes on
    as long as the next track is at most ``DURATION_GAP`` seconds longer.
    """
    key = F.regexp_replace(F.upper("title"), r"[^\p{L}\p{Nd}]", "")
    named = (tracks.where(present("track_id") & present("artist_id") & F.col("duration").isNotNull())
                   .select("track_id", "artist_id", key.alias("title"),
                           F.col("duration").cast("double").alias("duration"))
                   .where(F.col("title") != ""))
    same = Window.partitionBy("artist_id", "title")
    by_length = same.orderBy("duration", "track_id")
    step = F.col("duration") - F.lag("duration").over(by_length) > DURATION_GAP
    parts = named.withColumn("_new", F.coalesce(step, F.lit(True)).cast("int"))
    parts = parts.withColumn("_part", F.sum("_new").over(
        by_length.rowsBetween(Window.unboundedPreceding, 0)))
    group = Window.partitionBy("artist_id", "title", "_part")
    return parts.select("track_id", F.min("track_id").over(group).alias("recording_id"),
                        F.count("*").over(group).alias("n_tracks")).where("n_tracks > 1")
