"""Models: held-out accuracy, and brute-force checks of the scoring rules."""

from __future__ import annotations

import math
import os
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tonearm.ml import clusters, genre_words, hotness
from tonearm.plans import jobs
from tonearm.sources.tables import read_song_rows, read_table
from tonearm.sources.typed import typed_songs


@pytest.fixture(scope="module")
def songs(spark):
    return typed_songs(read_song_rows(spark, sample("sf0.01")))


def test_hotness_model_beats_the_mean(spark, songs, scratch):
    report = hotness.train_hotness_model(songs, os.path.join(scratch, "m"),
                                         os.path.join(scratch, "p")).first()
    assert report.n_train > 0 and report.n_test > 0
    assert report.rmse <= 0.9 * report.baseline_rmse
    predictions = spark.read.parquet(os.path.join(scratch, "p"))
    assert predictions.count() == report.n_test
    assert predictions.where(~F.col("track_id").rlike("[0-9]$")).count() == 0


def test_training_takes_no_more_tasks_than_cores(spark, songs, scratch):
    class Fitted(Exception):
        pass

    class Estimator:
        def fit(self, train):
            raise Fitted(train.rdd.getNumPartitions())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        with mock.patch.object(hotness, "hotness_estimator", Estimator), pytest.raises(Fitted) as fitted:
            hotness.train_hotness_model(songs, os.path.join(scratch, "m"), os.path.join(scratch, "p"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert fitted.value.args[0] == spark.sparkContext.defaultParallelism


def test_each_track_goes_to_its_nearest_center(songs):
    model, assigned = clusters.cluster_tracks(songs, k=5)
    centers = model.stages[-1].clusterCenters()
    scaler = model.stages[1]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    rows = assigned.collect()
    assert len({r.track_id for r in rows}) == len(rows)
    for r in rows[:500]:
        x = [(getattr(r, c) - m) / s for c, m, s in zip(clusters.AUDIO_FEATURES, mean, std)]
        dists = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
        assert math.isclose(dists[r.cluster], min(dists), rel_tol=1e-6, abs_tol=1e-9)


def test_genre_scores_match_brute_force(spark):
    # Invented artists: X* train, Y1/Y2 held out (ids ending in a digit).
    train = [("X" + chr(65 + i), "SUN" if i < 6 else "RAIN") for i in range(12)]
    train += [("X" + chr(65 + i), "MOON") for i in range(12)]
    words = spark.createDataFrame(train + [("Y1", "SUN"), ("Y1", "STAR"), ("Y2", "MOON")],
                                  "artist_id string, word string")
    holders = spark.createDataFrame(
        [("X" + chr(65 + i), "pop") for i in range(6)]
        + [("X" + chr(65 + i), "rock") for i in range(6, 12)]
        + [("X" + chr(65 + i), "jazz") for i in range(0, 12, 4)] + [("XZ", "folk")],
        "artist_id string, term string")
    alpha, z, k = 2.0, 1.0, 3
    shares = genre_words.term_shares(holders)
    gains = genre_words.fit_word_gains(words.where(~genre_words.held_out()), holders, shares,
                                       alpha, z)
    got = {(r.artist_id, r.position): (r.term, round(r.score, 9)) for r in
           genre_words.predict_terms(words.where(genre_words.held_out()), gains, shares,
                                     k).collect()}
    # Brute force: score every term for every held-out artist.
    h_rows, w_rows = holders.collect(), words.collect()
    labelled = {r.artist_id for r in h_rows}
    holds = {(r.artist_id, r.term) for r in h_rows}
    terms = sorted({r.term for r in h_rows})
    share = {t: sum(1 for a in labelled if (a, t) in holds) / len(labelled) for t in terms}
    users: dict[str, set[str]] = {}
    for r in w_rows:
        if r.artist_id.startswith("X") and r.artist_id in labelled:
            users.setdefault(r.word, set()).add(r.artist_id)

    def gain(w, t):
        cw = len(users.get(w, ()))
        cwt = sum(1 for u in users.get(w, ()) if (u, t) in holds)
        d = cwt - share[t] * cw
        if cwt >= 2 and d > z * math.sqrt(cw * share[t] * (1 - share[t])):
            return d / (cw + alpha)
        return 0.0
    expected = {}
    for a in ("Y1", "Y2"):
        ws = [r.word for r in w_rows if r.artist_id == a]
        scores = sorted((-round(share[t] + sum(gain(w, t) for w in ws) / len(ws), 9), t)
                        for t in terms)
        for pos, (neg, t) in enumerate(scores[:k], start=1):
            expected[(a, pos)] = (t, -neg)
    assert got == expected
    assert got[("Y1", 1)][0] == "pop" and got[("Y2", 1)][0] in ("pop", "rock")


def test_genres_are_told_from_the_titles_of_unseen_artists(spark):
    terms = read_table(spark, sample("sf0.01"), "tagged_artist_terms")
    predictions = jobs.genre_from_title_model(spark, sample("sf0.01"))
    report = genre_words.evaluate_predictions(predictions, terms).first()
    assert report.n_artists > 50
    assert report.precision > 1.5 * report.baseline_precision
    assert predictions.where("held_out").count() > 0
    assert predictions.where("NOT held_out").count() > 0


def test_terms_that_words_reach_are_not_shuffled(spark):
    predictions = jobs.genre_from_title_model(spark, sample("sf0.01"))
    plan = predictions._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(artist_id" in plan
    assert not re.search(r"hashpartitioning\(artist_id#\d+, term", plan), plan
