"""Estimates checked against exact answers computed by brute force."""

from __future__ import annotations

import bisect

import pytest

from tests.conftest import sample
from tonearm.plans import approx, catalogue, distributions
from tonearm.sources.tables import read_song_rows
from tonearm.sources.typed import typed_songs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def songs(spark, request):
    return typed_songs(read_song_rows(spark, sample(request.param)))


def test_distinct_estimates_within_five_percent(songs):
    est = approx.approx_distinct_counts(songs).first()
    exact = {
        "n_songs": catalogue.distinct_songs(songs).first()[0],
        "n_artists": catalogue.distinct_artists(songs).first()[0],
        "n_albums": catalogue.distinct_albums(songs).first()[0],
    }
    for name, value in exact.items():
        assert abs(est[name] - value) <= 0.05 * value, name


def test_common_words_estimates_within_bound(songs):
    exact = {r.word: r.n_occurrences for r in catalogue.title_word_counts(songs).collect()}
    total = sum(exact.values())
    c5 = sorted(exact.values(), reverse=True)[4]
    got = approx.approx_common_title_words(songs).orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3, 4, 5]
    assert len({r.word for r in got}) == 5
    for r in got:
        assert exact[r.word] >= c5 - 0.001 * total
        assert abs(r.n_occurrences - exact[r.word]) <= 0.001 * total


def test_duration_quantile_ranks(songs):
    triples = (songs.where("track_id <> '' AND key <> '' AND duration IS NOT NULL")
                    .select("track_id", "key", "duration").distinct().collect())
    by_key: dict[str, list[float]] = {}
    for r in triples:
        by_key.setdefault(r.key, []).append(r.duration)
    for r in distributions.duration_quantiles_by_key(songs).collect():
        values = sorted(by_key[r.key])
        n = len(values)
        assert r.n_tracks == n
        assert r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
