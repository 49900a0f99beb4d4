"""Delivery reports on small invented deliveries with hand-worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tonearm.plans import quality

SCHEMA = ("source_file string, line_no bigint, track_id string, updated_at timestamp, "
          "title string, duration string, loudness string, tempo string, "
          "song_hotness string, artist_hotness string")


@pytest.fixture()
def deliveries(spark):
    t = dt.datetime
    # Invented deliveries d1 < d2 < d3. T1 is corrected in d2, then a late,
    # older version of T1 arrives in d3; T2 arrives twice as a copy; one
    # line has no track id.
    rows = [
        ("d1", 2, "T1", t(2024, 1, 1), "Song", "100", "-5", "120", "0.5", "0.4"),
        ("d1", 3, "T2", t(2024, 1, 2), "Other", "200", "-6", "90", "nan", "0.3"),
        ("d1", 3, "T2", t(2024, 1, 2), "Other", "200", "-6", "90", "nan", "0.3"),
        ("d2", 2, "T1", t(2024, 3, 1), "song", "101", "-5", "120", "0.5", "0.4"),
        ("d2", 3, "", t(2024, 3, 2), "Nobody", "1", "1", "1", "1", "1"),
        ("d3", 2, "T1", t(2024, 2, 1), "Song", "100", "-5", "120", "NA", "0.4"),
        ("d3", 3, "T3", t(2024, 3, 5), "New", "300", "-7", "100", "0.9", "0.8"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_report_classifies_lines(deliveries):
    got = {r.source_file: tuple(r)[1:] for r in
           quality.delivery_merge_report(deliveries).collect()}
    # (n_lines, n_new, n_replacing, n_stale, n_without_track)
    assert got == {"d1": (2, 2, 0, 0, 0), "d2": (2, 0, 1, 0, 1), "d3": (2, 1, 0, 1, 0)}


def test_version_history_lists_changes_in_event_time_order(deliveries):
    got = {(r.track_id, r.version): (r.source_file, r.changed) for r in
           quality.track_version_history(deliveries).collect()}
    assert got == {
        ("T1", 1): ("d1", []),
        ("T1", 2): ("d3", ["song_hotness"]),
        ("T1", 3): ("d2", ["title", "duration", "song_hotness"]),
        ("T2", 1): ("d1", []),
        ("T3", 1): ("d3", []),
    }


def test_late_rows_against_the_previous_files(deliveries):
    got = {r.source_file: (r.n_rows, r.n_late) for r in
           quality.late_row_report(deliveries).collect()}
    # d1 has no watermark; d2's is 2024-01-02 less a day; d3's is 2024-03-02
    # less a day, so its 2024-02-01 row is late.
    assert got == {"d1": (3, 0), "d2": (2, 0), "d3": (2, 1)}
