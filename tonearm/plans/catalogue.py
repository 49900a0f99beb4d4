"""The thirteen catalogue results: three distinct counts and ten rankings.

Each function takes the typed song rows (see ``sources.typed.typed_songs``)
and, for genres, the raw tag rows, and returns a lazy DataFrame. Each query
drops only the rows that miss a column it uses, so a row with a bad duration
still counts for tempo.

Definitions:

- a song is a track id, an artist an artist id, an album an
  (artist id, album name) pair; ids are compared exactly as given;
- a measure ranking ranks distinct (id, value) pairs, so an artist with two
  hotness values can take two places;
- ties are broken by ascending id, key, term or word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import STOP_WORDS, title_words
from tonearm.functions.values import present
from tonearm.operators.aggregates import (count_by, count_distinct, count_distinct_by,
                                           distinct_pairs)
from tonearm.operators.filters import above_threshold
from tonearm.operators.ranking import top_k
from tonearm.operators.weighted_join import weighted_group_mean
from tonearm.sources.typed import term_pairs

DEFAULT_K = 5
CONFIDENCE_BOUND = 0.7


# ---- distinct counts -------------------------------------------------------

def distinct_songs(songs: DataFrame) -> DataFrame:
    """Number of distinct present track ids, as ``n_songs``."""
    return count_distinct(songs.where(present("track_id")), ["track_id"], "n_songs")


def distinct_artists(songs: DataFrame) -> DataFrame:
    """Number of distinct present artist ids, as ``n_artists``."""
    return count_distinct(songs.where(present("artist_id")), ["artist_id"], "n_artists")


def distinct_albums(songs: DataFrame) -> DataFrame:
    """Number of distinct (artist id, album) pairs, both non-empty.

    An album name shared by ten artists counts ten times.
    """
    rows = songs.where(present("artist_id") & present("album"))
    return count_distinct(rows, ["artist_id", "album"], "n_albums")


# ---- measure rankings ------------------------------------------------------

def measure_pairs(songs: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (key, value) pairs with a present key and a valid value."""
    return distinct_pairs(songs.where(present(key) & F.col(value).isNotNull()), key, value)


def rank_measure(songs: DataFrame, key: str, value: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k distinct (key, value) pairs by value, ties by ascending key."""
    return top_k(measure_pairs(songs, key, value), value, key, k)


def loudest_songs(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_measure(songs, "track_id", "loudness", k)


def longest_songs(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_measure(songs, "track_id", "duration", k)


def fastest_songs(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_measure(songs, "track_id", "tempo", k)


def familiar_artists(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_measure(songs, "artist_id", "artist_familiarity", k)


def hottest_songs(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_measure(songs, "track_id", "song_hotness", k)


def artist_hotness_pairs(songs: DataFrame) -> DataFrame:
    """Distinct valid (artist_id, artist_hotness) pairs.

    Shared by the artist hotness ranking and the genre means.
    """
    return measure_pairs(songs, "artist_id", "artist_hotness")


def hottest_artists(songs: DataFrame | None = None, k: int = DEFAULT_K,
                    hotness_pairs: DataFrame | None = None) -> DataFrame:
    """Top-k (artist, hotness) pairs; pairs, not artists, are ranked."""
    pairs = hotness_pairs if hotness_pairs is not None else artist_hotness_pairs(songs)
    return top_k(pairs, "artist_hotness", "artist_id", k)


# ---- count rankings --------------------------------------------------------

def confident_key_rows(songs: DataFrame, bound: float = CONFIDENCE_BOUND) -> DataFrame:
    """Rows with a non-empty key and a confidence strictly above ``bound``.

    The bound is compared as a 32-bit float, like the column, so a
    confidence of exactly 0.7 does not pass 0.7.
    """
    return above_threshold(songs.where(present("key")), "key_confidence", bound)


def key_counts(songs: DataFrame, bound: float = CONFIDENCE_BOUND) -> DataFrame:
    """Qualifying rows per key text, repeats included."""
    return count_by(confident_key_rows(songs, bound).select("key"), "key", "n_songs")


def popular_keys(songs: DataFrame, k: int = DEFAULT_K,
                 bound: float = CONFIDENCE_BOUND) -> DataFrame:
    """The k keys with the most confident rows, ties by ascending key text."""
    return top_k(key_counts(songs, bound), "n_songs", "key", k)


def artist_track_counts(songs: DataFrame) -> DataFrame:
    """Distinct present track ids per present artist id."""
    rows = songs.where(present("artist_id") & present("track_id"))
    return count_distinct_by(rows, "artist_id", "track_id", "n_tracks")


def prolific_artists(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k artists with the most distinct tracks; ties cut at k."""
    return top_k(artist_track_counts(songs), "n_tracks", "artist_id", k)


# ---- genres ----------------------------------------------------------------

def genre_mean_hotness(songs: DataFrame | None, terms: DataFrame,
                       hotness_pairs: DataFrame | None = None) -> DataFrame:
    """Per term: joined row count and mean artist hotness over joined rows.

    Every usable tag row (repeats kept) is paired with every distinct
    hotness value of its artist. The mean is in double precision, rounded
    to 6 decimals.
    """
    pairs = hotness_pairs if hotness_pairs is not None else artist_hotness_pairs(songs)
    means = weighted_group_mean(term_pairs(terms), pairs, "artist_id", "term",
                                "artist_hotness", "mean_hotness", "n_rows")
    return means.select("term", "n_rows", F.round("mean_hotness", 6).alias("mean_hotness"))


def hottest_genres(songs: DataFrame | None, terms: DataFrame, k: int = DEFAULT_K,
                   hotness_pairs: DataFrame | None = None) -> DataFrame:
    """The k terms with the highest mean artist hotness, ties by term."""
    means = genre_mean_hotness(songs, terms, hotness_pairs).select("term", "mean_hotness")
    return top_k(means, "mean_hotness", "term", k)


# ---- title words -----------------------------------------------------------

def title_word_rows(songs: DataFrame, stop_words=STOP_WORDS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per title word occurrence, stop words removed."""
    words = F.explode(title_words("title", stop_words)).alias("word")
    return songs.where(F.col("title").isNotNull()).select(*keep, words)


def title_word_counts(songs: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Every word outside the stop list with all its occurrences."""
    return count_by(title_word_rows(songs, stop_words), "word", "n_occurrences")


def common_title_words(songs: DataFrame, k: int = DEFAULT_K,
                       stop_words=STOP_WORDS) -> DataFrame:
    """The k most frequent title words, ties by ascending word."""
    return top_k(title_word_counts(songs, stop_words), "n_occurrences", "word", k)
