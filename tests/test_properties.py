"""Random small catalogues: the Spark plans agree with the reference SQL.

Rows are invented from pools of awkward values: ids differing only by case
or a trailing space, measures such as ``-0.0``, ``0.7``, `` 7 ``, ``nan`` and
``1e50``, keys such as ``-1`` and `` 7``, titles with tabs, digits,
punctuation, ``ß`` and a letter beyond the Basic Multilingual Plane.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of_duck, rows_of_spark, same_rows
from tonearm.plans import artists, catalogue, distributions, genres
from tonearm.plans.sql import query_sql
from tonearm.sources.tables import SONG_SCHEMA, TERM_SCHEMA
from tonearm.sources.typed import typed_songs

IDS = ["T1", "T2", "t1", "T1 ", "", None]
ARTISTS = ["A1", "A2", "a1", "A1 ", "", None]
ALBUMS = ["Hits", "hits", "Live", "", None]
MEASURES = ["1.5", " 2 ", "-0.0", "0.0", "0.7", "0.70000005", "0.9", "-3", "NA", "nan",
            "1e50", "inf", "", None, "1e-3", "3.0"]
KEYS = ["0", "7", " 7", "-1", "11", "", None]
TITLES = ["Love Me", "Don't\tStop 99", "Straße of LOVE", "the THE a", "x\U0001D400y", "",
          None, "Rock-n-Roll (Album Version)"]
TERMS = ["rock", "Rock", " rock ", "pop", "", None]

song_row = st.fixed_dictionaries({
    "track_id": st.sampled_from(IDS), "artist_id": st.sampled_from(ARTISTS),
    "album": st.sampled_from(ALBUMS), "title": st.sampled_from(TITLES),
    "key": st.sampled_from(KEYS), "duration": st.sampled_from(MEASURES),
    "loudness": st.sampled_from(MEASURES), "key_confidence": st.sampled_from(MEASURES),
    "artist_hotness": st.sampled_from(MEASURES), "song_hotness": st.sampled_from(MEASURES),
})
term_row = st.tuples(st.sampled_from(ARTISTS), st.sampled_from(TERMS))

QUERIES = {
    "loudest_songs": lambda s, t: catalogue.loudest_songs(s),
    "hottest_artists": lambda s, t: catalogue.hottest_artists(s),
    "popular_keys": lambda s, t: catalogue.popular_keys(s),
    "distinct_albums": lambda s, t: catalogue.distinct_albums(s),
    "common_title_words": lambda s, t: catalogue.common_title_words(s),
    "genre_mean_hotness": lambda s, t: catalogue.genre_mean_hotness(s, t),
    "artist_profile": lambda s, t: artists.artist_profile(s, t),
    "loudness_by_key": lambda s, t: distributions.loudness_by_key(s),
    "genre_track_counts": lambda s, t: genres.genre_track_counts(s, t),
}


def _song_table(rows):
    full = []
    for i, r in enumerate(rows):
        rec = {f.name: None for f in SONG_SCHEMA.fields}
        rec.update(r, source_file="d1", line_no=i + 1, updated_at=dt.datetime(2024, 1, 1))
        full.append(tuple(rec[f.name] for f in SONG_SCHEMA.fields))
    return full


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(songs=st.lists(song_row, min_size=1, max_size=25),
       terms=st.lists(term_row, min_size=1, max_size=12))
def test_random_catalogues_match_reference_sql(spark, songs, terms):
    song_rows = _song_table(songs)
    song_df = spark.createDataFrame(song_rows, SONG_SCHEMA)
    term_df = spark.createDataFrame([(a, t, None, None) for a, t in terms], TERM_SCHEMA)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    song_pd = pd.DataFrame(song_rows, columns=SONG_SCHEMA.fieldNames()).astype(
        {c: "object" for c in SONG_SCHEMA.fieldNames() if c not in ("line_no", "updated_at")})
    term_pd = pd.DataFrame([(a, t, None, None) for a, t in terms],
                           columns=TERM_SCHEMA.fieldNames()).astype("object")
    con.register("song_pd", song_pd)
    con.register("term_pd", term_pd)
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in SONG_SCHEMA.fieldNames()
                     if c not in ("line_no", "updated_at"))
    con.sql(f"CREATE TABLE song_info AS SELECT {cols}, line_no, updated_at FROM song_pd")
    con.sql("CREATE TABLE artist_terms AS SELECT CAST(artist_id AS VARCHAR) AS artist_id, "
            "CAST(term AS VARCHAR) AS term, CAST(term_freq AS VARCHAR) AS term_freq, "
            "CAST(term_weight AS VARCHAR) AS term_weight FROM term_pd")
    typed = typed_songs(song_df)
    for name, plan in QUERIES.items():
        got = rows_of_spark(plan(typed, term_df))
        want = rows_of_duck(con.sql(query_sql(name)))
        assert same_rows(got, want), (name, got, want)
