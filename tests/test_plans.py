"""Physical plans keep the properties the queries rely on at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tests.conftest import sample
from tonearm.plans import jobs

RANKINGS = ["loudest_songs", "longest_songs", "fastest_songs", "familiar_artists",
            "hottest_songs", "hottest_artists", "popular_keys", "prolific_artists",
            "hottest_genres", "common_title_words"]
PER_GROUP = ["top_songs_per_artist", "hottest_songs_per_genre", "title_words_per_genre",
             "title_words_by_decade"]
BATCH = RANKINGS + PER_GROUP + ["prolific_artists_with_ties",
    "distinct_songs", "distinct_artists", "distinct_albums", "key_counts", "title_word_counts",
    "genre_mean_hotness", "artist_profile", "genre_track_counts", "song_quality_report",
    "conflicting_track_values", "duplicate_row_report", "late_row_report",
    "delivery_merge_report", "term_cooccurrence", "approx_distinct_counts",
    "duration_quantiles_by_key", "duplicate_recordings", "genre_from_title_model"]


def _plan(spark, name: str) -> str:
    # The jobs return what they have written; the plan of interest is before that.
    with mock.patch.object(jobs, "_finish", lambda query, result, *_: result):
        df = getattr(jobs, name)(spark, sample("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RANKINGS)
def test_rankings_take_ordered_without_a_global_sort(spark, name):
    plan = _plan(spark, name)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", PER_GROUP)
def test_group_limits_run_before_the_shuffle(spark, name):
    plan = _plan(spark, name)
    assert re.search(r"WindowGroupLimit .*Partial", plan), plan


@pytest.mark.parametrize("name", BATCH)
def test_no_python_row_evaluation(spark, name):
    plan = _plan(spark, name)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, (name, marker)


def test_scans_read_only_the_columns_used(spark):
    plan = _plan(spark, "loudest_songs")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<track_id:string,loudness:string>"]


def test_present_id_filters_reach_the_scan(spark):
    plan = _plan(spark, "distinct_artists")
    assert re.search(r"PushedFilters: \[IsNotNull\(artist_id\), Not\(EqualTo\(artist_id,\)\)\]",
                     plan), plan


def test_ties_at_the_cut_use_a_bounded_lookup(spark):
    plan = _plan(spark, "prolific_artists_with_ties")
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
