"""Distributions of tracks over years, tempo, duration, key and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.values import known_year, present
from tonearm.operators.aggregates import count_distinct_by, mean_by

# Rank accuracy of the approximate quantiles: a returned value's rank lies
# within about n / QUANTILE_ACCURACY of the requested rank.
QUANTILE_ACCURACY = 10_000


def yearly_song_counts(songs: DataFrame) -> DataFrame:
    """Distinct present tracks per known release year (digits, not 0)."""
    rows = songs.where(present("track_id")).select(known_year("year").alias("year"), "track_id")
    return count_distinct_by(rows.where(F.col("year").isNotNull()), "year", "track_id", "n_songs")


def _track_values(songs: DataFrame, value: str, *extra: str) -> DataFrame:
    return (songs.where(present("track_id") & F.col(value).isNotNull())
                 .select("track_id", *extra, value).distinct())


def _histogram(pairs: DataFrame, value: str, width: float, name: str) -> DataFrame:
    # Values whose bucket does not fit an int are counted under NULL.
    step = F.floor(F.col(value).cast("double") / F.lit(width)).try_cast("int")
    return (pairs.select(F.try_multiply(step, F.lit(int(width))).alias(name))
                 .groupBy(name).agg(F.count(F.lit(1)).alias("n_tracks")))


def tempo_histogram(songs: DataFrame, width: int = 10) -> DataFrame:
    """Distinct (track, tempo) pairs per tempo bucket of ``width`` BPM."""
    return _histogram(_track_values(songs, "tempo"), "tempo", width, "bucket")


def duration_histogram(songs: DataFrame) -> DataFrame:
    """Distinct (track, duration) pairs per whole minute (rounded down)."""
    pairs = _track_values(songs, "duration")
    minute = F.floor(F.col("duration").cast("double") / F.lit(60.0)).try_cast("int")
    return pairs.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("n_tracks"))


def loudness_by_key(songs: DataFrame) -> DataFrame:
    """Per key text: distinct (track, key, loudness) triples and mean loudness."""
    triples = _track_values(songs.where(present("key")), "loudness", "key")
    return mean_by(triples, "key", "loudness", "n_tracks", "mean_loudness")


def mode_key_counts(songs: DataFrame) -> DataFrame:
    """Distinct tracks per (key, mode), mode exactly '0' or '1'."""
    rows = songs.where(present("track_id") & present("key") & F.col("mode").isin("0", "1"))
    return count_distinct_by(rows, ["key", "mode"], "track_id", "n_tracks")


def duration_quantiles_by_key(songs: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: exact triple count and approximate median and 90th percentile.

    The percentiles come from a mergeable quantile sketch per key, so each
    task summarizes its rows in bounded memory and a key holding a third of
    all rows is never gathered in one place.
    """
    triples = _track_values(songs.where(present("key")), "duration", "key")
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (triples.groupBy("key")
                   .agg(F.count(F.lit(1)).alias("n_tracks"), q.alias("_q"))
                   .select("key", "n_tracks",
                           F.col("_q")[0].cast("float").alias("p50"),
                           F.col("_q")[1].cast("float").alias("p90")))


def yearly_hotness(songs: DataFrame) -> DataFrame:
    """Per known release year: distinct (track, song hotness) pairs and
    their mean hotness in double precision."""
    pairs = (songs.where(present("track_id") & F.col("song_hotness").isNotNull())
                  .select(known_year("year").alias("year"), "track_id", "song_hotness")
                  .where(F.col("year").isNotNull()).distinct())
    return mean_by(pairs, "year", "song_hotness", "n_tracks", "mean_song_hotness")
