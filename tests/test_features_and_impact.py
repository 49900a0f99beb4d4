"""Artists ranked by features, months without rows, and the impact of a delivery."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.compare import duck_connection, rows_of_duck, rows_of_spark, same_rows
from tests.conftest import sample
from tonearm.plans import features, genres, jobs, report
from tonearm.plans.sql import query_sql
from tonearm.sources.delimited import NoUsableTagRows

TRACKS = "artist_id string, artist_name string, title string"


@pytest.mark.parametrize("seed", range(3))
def test_scores_match_solving_the_equations(spark, seed):
    rng = random.Random(seed)
    ids = [f"A{i:02}" for i in range(30)]
    name = {a: f"Näme {i % 27}" for i, a in enumerate(ids)}  # three names belong to two artists
    rows = [(a, name[a], None) for a in ids] + [("", "Nobody", "x (feat. Näme 1)"), (None, "Nobody", "x")]
    means = {f"NÄME {i}": f"A{i:02}" for i in range(27)}
    votes = np.zeros((30, 30))
    for _ in range(120):
        a, guest = rng.choice(ids[:20]), rng.choice(ids[::-1][:25])
        rows.append((a, name[a].lower() + " ", f"Song\n(live) {rng.choice(['(feat. ', '(Feat. '])} {name[guest]}) (feat. Näme 3)"))
        meant = means[name[guest].upper()]
        if meant != a:
            votes[ids.index(meant), ids.index(a)] += 1
    rows += [("A25", name["A25"], t) for t in ("(feat. Unknown)", "(feat. )", "(feat. Näme 2", "feat. Näme 2")]
    cast = votes.sum(axis=0)
    passed = np.where(cast > 0, votes / np.maximum(cast, 1), 1 / 30)
    exact = np.linalg.solve(np.eye(30) - 0.85 * passed, np.full(30, 0.15 / 30))
    got = {r.artist_id: r for r in features.featured_artist_rank(spark.createDataFrame(rows, TRACKS)).collect()}
    assert sorted(got) == ids
    assert [got[a].n_tracks for a in ids] == votes.sum(axis=1).tolist()
    assert [got[a].score for a in ids] == pytest.approx(exact.tolist(), rel=1e-3)
    assert sum(r.score for r in got.values()) == pytest.approx(1)


def test_artists_without_guests_share_alike(spark):
    rows = spark.createDataFrame([("A", "a", "t"), ("B", "b", None)], TRACKS)
    assert [r.score for r in features.featured_artist_rank(rows).collect()] == [0.5, 0.5]
    assert features.featured_artist_rank(rows.limit(0)).count() == 0


def test_months_without_rows_keep_the_last_hotness(spark):
    at = lambda month, day=1: dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)
    songs = spark.createDataFrame(
        [("A", 0.25, at(1), "f", 2), ("A", 0.5, at(3, 31), "e", 2), ("A", 0.75, at(3, 2), "g", 3),
         ("B", 1.0, at(4), "f", 3), ("B", None, at(5), "f", 4), ("", 0.1, at(6), "f", 5)],
        "artist_id string, artist_hotness float, updated_at timestamp, source_file string, line_no long")
    terms = spark.createDataFrame([("A", "folk"), ("A", "folk"), ("B", "folk"), ("B", "ska"), ("C", "pop")],
                                  "artist_id string, term string")
    got = {(r.month.month, r.term): (r.n_artists, r.mean_hotness)
           for r in genres.genre_hotness_by_month(songs, terms).collect()}
    assert got == {(1, "folk"): (1, 0.25), (2, "folk"): (1, 0.25), (3, "folk"): (1, 0.5),
                   **{(m, "folk"): (2, 0.75) for m in (4, 5, 6)}, **{(m, "ska"): (1, 1.0) for m in (4, 5, 6)}}


def test_impact_is_the_report_without_and_with_the_files(spark, scratch):
    folder = sample("sf0.001")
    con = duck_connection(folder)
    before = {r[:2]: r[2:] for r in rows_of_duck(con.sql(query_sql("catalog_report_run")))}
    songs, terms = con.sql(query_sql("read_song_files")).df(), con.sql(query_sql("read_term_files")).df()
    con.register("new_songs", songs)
    con.register("new_terms", terms)
    for table in ("song_info", "artist_terms"):
        new = "new_songs" if table == "song_info" else "new_terms"
        con.sql(f"CREATE TABLE with_{table} AS SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {new}")
        con.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM with_{table}")
    after = {r[:2]: r[2:] for r in rows_of_duck(con.sql(query_sql("catalog_report_run")))}
    none = (None, None)
    expected = [(*place, before.get(place, none)[0], after.get(place, none)[0],
                 before.get(place, none)[1], after.get(place, none)[1]) for place in {*before, *after}]
    impact = jobs.delivery_impact_report(spark, folder, scratch)
    assert same_rows(rows_of_spark(impact), expected)
    assert before != after
    assert spark.read.parquet(f"{scratch}/impact").count() == len(expected)


def test_impact_fails_for_tag_rows_that_nobody_can_use(spark, scratch):
    songs = jobs.read_song_rows(spark, sample("sf0.001"))
    terms = jobs.terms_of(spark, sample("sf0.001"))
    useless = spark.createDataFrame([("A;folk", None)], "artist_id string, term string")
    with pytest.raises(NoUsableTagRows):
        report.delivery_impact(songs, terms, songs, useless, scratch)
