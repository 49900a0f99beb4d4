"""Typing and cleaning of raw catalogue rows.

Song rows keep every row: a bad cell becomes NULL and never removes its row,
because a track with a broken duration still competes on tempo. Tag rows are
split into usable rows (present artist id and non-empty term) and a
quarantine of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.values import (
    SONG_MEASURES, invalid_measure, measure, present, year_value,
)

# Text columns of a song row that are passed through untouched.
SONG_TEXT_COLUMNS = ("track_id", "artist_id", "album", "title", "key")

# Delivery bookkeeping columns, passed through when the input has them.
DELIVERY_COLUMNS = ("source_file", "line_no", "updated_at")

# Column order of the typed song table.
TYPED_SONG_COLUMNS = (
    *SONG_TEXT_COLUMNS, *SONG_MEASURES, "year", *DELIVERY_COLUMNS,
)


def typed_songs(raw: DataFrame, extra: tuple[str, ...] = ("mode",)) -> DataFrame:
    """Every song row with measures as 32-bit floats and year as int.

    ``extra`` names further raw text columns to carry along (such as
    ``mode``) when the input has them. Only the expressions a later query
    uses are evaluated, since Catalyst prunes the rest.
    """
    have = set(raw.columns)
    cols = [F.col(c) for c in SONG_TEXT_COLUMNS]
    cols += [measure(c).alias(c) for c in SONG_MEASURES]
    cols.append(year_value("year").alias("year") if "year" in have
                else F.lit(None).cast("int").alias("year"))
    cols += [F.col(c) for c in DELIVERY_COLUMNS if c in have]
    cols += [F.col(c) for c in extra if c in have]
    return raw.select(*cols)


def load_songs_typed(raw: DataFrame) -> DataFrame:
    """The typed song table: one output row per input row, repeats kept."""
    return typed_songs(raw, extra=()).select(*TYPED_SONG_COLUMNS)


def invalid_measure_counts(raw: DataFrame) -> DataFrame:
    """One row: per measure column, non-empty texts that failed validation."""
    return raw.agg(*[
        F.count_if(invalid_measure(c)).alias(c) for c in SONG_MEASURES
    ])


def usable_term():
    """True for a tag row with a present artist id and a non-empty term."""
    return present("artist_id") & present("term")


def clean_terms(raw: DataFrame) -> DataFrame:
    """Usable tag rows, repeats kept, with frequency and weight as doubles."""
    return raw.where(usable_term()).select(
        "artist_id", "term",
        measure("term_freq", "double").alias("term_freq"),
        measure("term_weight", "double").alias("term_weight"),
    )


def quarantined_terms(raw: DataFrame) -> DataFrame:
    """Tag rows that cannot be used: missing artist id or empty term."""
    return raw.where(~F.coalesce(usable_term(), F.lit(False)))


def term_pairs(raw: DataFrame) -> DataFrame:
    """(artist_id, term) of every usable tag row, repeats kept."""
    return raw.where(usable_term()).select("artist_id", "term")
