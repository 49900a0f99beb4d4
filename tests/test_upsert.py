"""The current catalogue built from deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from tonearm.plans import upsert
from tonearm.plans.upsert import CatalogueStore, latest_per_track
from tonearm.sinks.tables import merge_keyed, read_keyed
from tonearm.sources.tables import read_song_rows
from tonearm.sources.typed import load_songs_typed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_rows_never_replace_newer_ones(spark, scratch):
    t = dt.datetime
    # Invented deliveries: (track, title, source_file, line_no, updated_at).
    rows = [
        ("T1", "old", "d1", 2, t(2024, 1, 1)),
        ("T1", "new", "d1", 3, t(2024, 3, 1)),
        ("T1", "late", "d2", 2, t(2024, 2, 1)),
        ("T2", "a", "d1", 4, t(2024, 1, 1)),
        ("T2", "b", "d2", 3, t(2024, 1, 1)),
        ("", "no id", "d2", 4, t(2024, 5, 1)),
    ]
    raw = spark.createDataFrame(rows, "track_id string, title string, source_file string, "
                                      "line_no bigint, updated_at timestamp")
    for c in ("artist_id", "album", "key", "year", "duration", "loudness", "tempo",
              "key_confidence", "artist_familiarity", "artist_hotness", "song_hotness"):
        raw = raw.withColumn(c, raw.title.substr(0, 0))
    typed = load_songs_typed(raw)
    store = CatalogueStore(spark, os.path.join(scratch, "store"))
    current = store.apply(typed)
    assert {r.track_id: r.title for r in current.collect()} == {"T1": "new", "T2": "b"}
    assert store.current_version() == 2


def test_per_delivery_merges_equal_one_merge_and_are_idempotent(spark, scratch):
    typed = load_songs_typed(read_song_rows(spark, sample("sf0.01")))
    one_shot = _rows(latest_per_track(typed))
    store = CatalogueStore(spark, os.path.join(scratch, "store"))
    files = typed.select(F.col("source_file").alias("_delivery")).distinct()
    first = files.orderBy("_delivery").limit(1)
    store.merge(typed, first)  # a run that stopped after the first delivery
    resumed = CatalogueStore(spark, os.path.join(scratch, "store"))
    assert resumed.merged_deliveries().collect() == first.collect()
    assert _rows(resumed.apply(typed)) == one_shot
    version = resumed.current_version()
    assert _rows(resumed.apply(typed)) == one_shot
    assert resumed.current_version() == version
    resumed.merge(typed, first)  # re-applying a merged delivery changes nothing
    assert _rows(resumed.current()) == one_shot


def test_rerunning_the_job_resumes_and_changes_nothing(spark, scratch):
    from tonearm.plans import jobs
    store = os.path.join(scratch, "store")
    first = _rows(jobs.catalog_upsert(spark, sample("odd"), store_dir=store))
    version = CatalogueStore(spark, store).current_version()
    again = _rows(jobs.catalog_upsert(spark, sample("odd"), store_dir=store))
    assert again == first
    assert CatalogueStore(spark, store).current_version() == version


def test_a_merge_rewrites_only_the_partitions_of_its_keys(spark, scratch):
    path = os.path.join(scratch, "table")
    assert read_keyed(spark, path) is None
    merge_keyed(spark.range(100).selectExpr("id AS k", "'old' AS v"), path, "k", partitions=8)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    change = spark.createDataFrame([(7, "new"), (200, "new")], "k long, v string")
    merge_keyed(change, path, "k")
    assert 6 <= len({os.path.dirname(f) for f in before & files()}) < 8
    merge_keyed(change, path, "k")  # a retry
    expected = {i: "old" for i in range(100)} | {7: "new", 200: "new"}
    assert sorted(map(tuple, read_keyed(spark, path).collect())) == sorted(expected.items())
    merge_keyed(change.limit(0), path, "k")
    assert read_keyed(spark, path).count() == 101


def test_a_merge_that_stopped_before_it_was_noted_is_done_again(spark, scratch, monkeypatch):
    typed = load_songs_typed(read_song_rows(spark, sample("odd")))
    store = CatalogueStore(spark, os.path.join(scratch, "store"))

    def stop(*args, **kwargs):
        merge_keyed(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(upsert, "merge_keyed", stop)
        with pytest.raises(RuntimeError):
            store.apply(typed, None)
    assert store.merged_deliveries().count() == 0
    assert _rows(store.apply(typed, None)) == _rows(latest_per_track(typed))
