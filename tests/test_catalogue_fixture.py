"""The thirteen results on the hand-worked catalogue, order included."""

from __future__ import annotations

import pytest

from tests import fixture
from tonearm.plans import artists, catalogue, report
from tonearm.sources.typed import typed_songs


@pytest.fixture(scope="module")
def songs(spark):
    return typed_songs(fixture.songs_df(spark))


@pytest.fixture(scope="module")
def terms(spark):
    return fixture.terms_df(spark)


def _values(df):
    cols = [c for c in df.columns if c != "position"]
    return [tuple(r[c] for c in cols) for r in df.orderBy("position").collect()] \
        if "position" in df.columns else [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", sorted(fixture.EXPECTED))
def test_result(songs, terms, name):
    results = report.catalogue_results(songs, terms)
    assert _values(results[name]) == fixture.EXPECTED[name]


def test_positions_are_one_based_ints(songs):
    df = catalogue.loudest_songs(songs)
    assert dict(df.dtypes)["position"] == "int"
    assert [r.position for r in df.orderBy("position").collect()] == [1, 2, 3, 4, 5]


def test_ties_at_the_cut_are_kept_only_with_ties(songs):
    cut = [r.artist_id for r in catalogue.prolific_artists(songs).collect()]
    tied = artists.prolific_artists_with_ties(songs).collect()
    assert len(cut) == 5
    assert {r.artist_id for r in tied} == {"A1", "A2", "A3", "A4", "A5", "A7"}
    assert set(cut) <= {r.artist_id for r in tied}
    assert {r.rank for r in tied if r.artist_id != "A1"} == {2}


def test_confidence_bound_compares_as_float(songs):
    counts = {r.key: r.n_songs for r in catalogue.key_counts(songs, 0.7).collect()}
    assert counts["7"] == 2  # 0.7 itself does not pass 0.7


def test_genre_means_weight_joined_rows(songs, terms):
    rows = {r.term: (r.n_rows, r.mean_hotness)
            for r in catalogue.genre_mean_hotness(songs, terms).collect()}
    assert rows["rock"] == (4, 0.8125)
    assert rows["pop"] == (3, 0.75)
    assert "jazz" not in rows and "ska" not in rows


def test_doubling_rows_doubles_counts_only(spark, terms):
    raw = fixture.songs_df(spark)
    doubled = typed_songs(raw.unionByName(raw))
    once = report.catalogue_results(typed_songs(raw), terms)
    twice = report.catalogue_results(doubled, terms)
    for name in fixture.EXPECTED:
        a, b = _values(once[name]), _values(twice[name])
        if name in ("popular_keys", "common_title_words"):
            assert [(k, 2 * v) for k, v in a] == b
        else:
            assert a == b


def test_row_order_and_partitioning_do_not_matter(spark, terms):
    raw = fixture.songs_df(spark)
    shuffled = typed_songs(raw.repartition(7).orderBy("title"))
    base = report.catalogue_results(typed_songs(raw.coalesce(1)), terms)
    other = report.catalogue_results(shuffled, terms.repartition(3))
    for name in fixture.EXPECTED:
        assert _values(base[name]) == _values(other[name])


def test_rank_with_ties_matches_a_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tonearm.operators.ranking import top_k_with_ties
    # Invented counts with ties at and around the cut.
    rows = [("a", 9), ("b", 7), ("c", 7), ("d", 5), ("e", 5), ("f", 5), ("g", 1), ("h", None)]
    df = spark.createDataFrame(rows, "id string, n bigint")
    for k in (1, 2, 3, 4, 6, 10):
        got = [tuple(r) for r in top_k_with_ties(df, "n", "id", k).collect()]
        w = Window.orderBy(F.col("n").desc())
        want = [tuple(r) for r in df.where("n IS NOT NULL").withColumn("rank", F.rank().over(w))
                .where(F.col("rank") <= k).orderBy(F.desc("n"), "id").collect()]
        assert got == want, k


def test_artist_name_variants(spark):
    # Invented rows: A1 under two spellings, A2 under one, an empty name ignored.
    rows = [("A1", "The Band"), ("A1", "Band, The"), ("A1", "The Band"), ("A2", "Solo"),
            ("A2", ""), ("", "Nobody"), (None, "X")]
    raw = spark.createDataFrame(rows, "artist_id string, artist_name string")
    got = [tuple(r) for r in artists.artist_name_variants(raw).collect()]
    assert got == [("A1", 2, ["Band, The", "The Band"])]


def test_distinct_rows_are_told_apart_by_line(spark):
    from tonearm.plans.quality import duplicate_row_report
    # Invented rows: two rows differ only by which column is null and must
    # count as two; the third row is a copy.
    rows = [("f1", 2, "T1", None, "x"), ("f1", 3, "T1", "x", None), ("f1", 3, "T1", "x", None),
            ("f2", 2, "T1", "y", "z"), ("f2", 3, "T2", "y", "z")]
    raw = spark.createDataFrame(
        rows, "source_file string, line_no long, track_id string, a string, b string")
    got = {r.source_file: (r.n_rows, r.n_distinct, r.n_repeated, r.n_known_tracks)
           for r in duplicate_row_report(raw).collect()}
    assert got == {"f1": (3, 2, 1, 0), "f2": (2, 2, 0, 1)}
