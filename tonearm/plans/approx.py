"""Estimated results for catalogues too large for exact answers.

- ``approx_distinct_counts``: HyperLogLog++ estimates of the distinct songs,
  artists and albums, with a relative standard deviation of 1% each. The
  sketches are merged partially per task, so memory is fixed whatever the
  data size, and repeated rows never raise an estimate.
- ``approx_common_title_words``: the most frequent title words from Spark's
  mergeable frequent-items sketch, which tracks a fixed number of words; each
  estimate is well within a thousandth of all word occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import STOP_WORDS
from tonearm.functions.values import present
from tonearm.plans.catalogue import DEFAULT_K, title_word_rows

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Words that the frequent-items sketch tracks at once.
TRACKED_WORDS = 20_000


def approx_distinct_counts(songs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row of estimated distinct songs, artists and albums."""
    album = F.when(present("artist_id") & present("album"), F.struct("artist_id", "album"))
    return songs.agg(
        F.approx_count_distinct(F.when(present("track_id"), F.col("track_id")), rsd)
         .cast("double").alias("n_songs"),
        F.approx_count_distinct(F.when(present("artist_id"), F.col("artist_id")), rsd)
         .cast("double").alias("n_artists"),
        F.approx_count_distinct(album, rsd).cast("double").alias("n_albums"))


def approx_common_title_words(songs: DataFrame, k: int = DEFAULT_K,
                              tracked: int = TRACKED_WORDS,
                              stop_words=STOP_WORDS) -> DataFrame:
    """The k words with the highest estimated counts, ties by word."""
    top = title_word_rows(songs, stop_words).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    ranked = F.array_sort(F.transform("top", lambda t: F.struct(
        (-t["count"]).alias("less"), t["item"].alias("word"))))
    return (top.select(F.posexplode(ranked).alias("at", "t"))
               .select((F.col("at") + 1).alias("position"), "t.word",
                       (-F.col("t.less")).cast("double").alias("n_occurrences")))
