"""Nearest tracks, term sets and similar names against plain Python on small invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import sample
from tonearm.operators import nearest
from tonearm.plans import artists, genres, jobs


@pytest.mark.parametrize("n", [1, 4, 700])
def test_nearest_points_match_all_pairs(spark, monkeypatch, n):
    monkeypatch.setattr(nearest, "CELL_POINTS", 40)
    rng = np.random.default_rng(n)
    places = np.concatenate([rng.normal(size=(n, 3)), rng.normal(size=(n // 20, 3)) * 50])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(places)], "point long, at array<double>")
    got = {r.point: [x.distance for x in r.near] for r in nearest.nearest_points(table, 6).collect()}
    apart = np.sort(np.linalg.norm(places[:, None] - places, axis=2), axis=1)[:, :6]
    assert sorted(got) == list(range(len(places)))
    for i, row in enumerate(apart):
        assert got[i] == pytest.approx(row.tolist())
    assert nearest.nearest_points(table.limit(0), 6).count() == 0


def test_frequent_term_sets_match_counting_all_sets(spark):
    rng = random.Random(3)
    held = defaultdict(set)
    rows = []
    for artist in range(300):
        for term in rng.sample(["rock", "Rock", "pop", "folk", "été", "ska"], rng.randrange(5)):
            held[artist].add(term)
            rows += [(f"A{artist}", term)] * rng.randrange(1, 3)
    rows += [("", "rock"), (None, "pop"), ("A1", ""), ("A2", None)]
    found = Counter(s for terms in held.values() for size in range(2, 6)
                    for s in combinations(sorted(terms), size))
    table = spark.createDataFrame(rows, "artist_id string, term string")
    for least, percent in ((10, 1), (10, 12.5)):
        got = {tuple(r.terms): r.n_artists
               for r in genres.frequent_term_sets(table, least, percent).collect()}
        bound = max(least, percent * len(held) / 100)
        assert got == {s: n for s, n in found.items() if n >= bound}
    assert genres.frequent_term_sets(table.limit(5)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_match_comparing_all_names(spark):
    rng = random.Random(11)
    names = ["The Beatles", "the beatles!", "Beatles", "Straße", "STRASSE", "Strase", "ab", "abc", "AB", None, "?",
             "Björk", "Bjork", "\U0001d400bcdefgh", "bcdefgh"]
    for _ in range(60):
        name = list(rng.choice(names[:3] + ["orchestra", "quartet 12", "northernlights"]))
        for _ in range(rng.randrange(4)):
            name[rng.randrange(len(name))] = rng.choice(["x", "", "yz"])
        names.append("".join(name))
    rows = [(f"A{i % 50}", n) for i, n in enumerate(names)] * 2 + [("", "The Beatles"), (None, "Beatles")]
    plain = {(a, "".join(c for c in n.upper() if c.isalpha() or c.isdecimal())) for a, n in rows if a and n}
    expected: dict = {}
    for (a, x), (b, y) in ((p, q) for p in plain for q in plain if p[0] != q[0] and p[1] and q[1]):
        distance = edits(x, y)
        if not distance or distance <= 2 and 4 * distance < min(len(x), len(y)):
            expected[a] = min(expected.get(a, (9, "")), (distance, b))
    table = spark.createDataFrame(rows, "artist_id string, artist_name string")
    got = {r.artist_id: (r.distance, r.other_artist_id) for r in artists.misspelt_artist_names(table).collect()}
    assert got == expected and {d for d, _ in got.values()} == {0, 1, 2}


def test_small_tables_of_points_are_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_POINTS", 40)
    places = np.random.default_rng(5).normal(size=(700, 3))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(places)], "point long, at array<double>")
    files = nearest.nearest_points(table, 6).inputFiles()
    assert sum("near-points" in file for file in files) > 4


def test_shortened_names_are_not_broadcast(spark):
    # A few names make thousands of rows, which the planner doesn't foresee.
    table = spark.createDataFrame([("A1", "northernlights"), ("A2", "northernlight")],
                                  "artist_id string, artist_name string")
    plan = artists.misspelt_artist_names(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [left#" in plan and "BroadcastHashJoin [left#" not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_run_over_the_samples(spark, scale):
    assert jobs.frequent_term_sets(spark, sample(scale)).count() > 0
    assert jobs.misspelt_artist_names(spark, sample(scale)).columns == [
        "artist_id", "other_artist_id", "distance"]
