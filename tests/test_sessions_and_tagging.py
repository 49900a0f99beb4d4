"""Change sessions and tagged songs over arriving files, with stops in between."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tonearm.sources.tables import LINES_SCHEMA, SONG_SCHEMA
from tonearm.streaming import sessions, tagging
from tonearm.streaming.sources import read_line_stream, read_song_stream

START = dt.datetime(2024, 1, 1)


def plain_sessions(rows):
    """(sessions, late rows) of (file, artist, time) rows, one at a time."""
    newest = defaultdict(lambda: START - dt.timedelta(days=999))
    for file, _, at in rows:
        newest[file] = max(newest[file], at)
    times, late = defaultdict(list), 0
    for file, artist, at in rows:
        earlier = [t for f, t in newest.items() if f < file]
        if earlier and at < max(earlier) - dt.timedelta(days=1):
            late += 1
        elif artist:
            times[artist].append(at)
    found = set()
    for artist, all_times in times.items():
        burst = []
        for at in [*sorted(all_times), dt.datetime.max]:
            if burst and at - burst[-1] >= dt.timedelta(days=7):
                found.add((artist, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(at)
    return found, late


def test_sessions_match_plain_python_over_restarts(spark, scratch):
    rng = random.Random(5)
    rows = [("f0", "A", START), ("f0", "A", START + dt.timedelta(days=7)),
            ("f0", "B", START), ("f0", "B", START + dt.timedelta(days=7, microseconds=-1))]
    for file in range(6):
        for _ in range(25):
            day = 12 * file + rng.choice([0, 1, 5, 11, 12, -1, -20]) + rng.random()
            rows.append((f"f{file}", rng.choice(["A", "B", "C", "D", "", None]), START + dt.timedelta(days=day)))
    rows.sort(key=lambda r: r[0])
    names = SONG_SCHEMA.fieldNames()
    # The third file is cut in two that arrive one after the other.
    cuts = [0, 40, 64, 90, len(rows)]
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = [dict(source_file=f, line_no=a + i, artist_id=x, updated_at=t.replace(tzinfo=dt.timezone.utc))
                for i, (f, x, t) in enumerate(rows[a:b])]
        table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in part], SONG_SCHEMA)
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if number != 1:  # two files wait for the third run
            sessions.start_artist_sessions(read_song_stream(spark, f"{scratch}/in"), f"{scratch}/out",
                                           f"{scratch}/progress").awaitTermination()
    found = sessions.read_sessions(spark, f"{scratch}/out").selectExpr(
        "artist_id", "unix_micros(started_at)", "unix_micros(ended_at)", "n_rows").collect()
    micros = lambda t: (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    expected, late = plain_sessions(rows)
    assert sorted(map(tuple, found)) == sorted((a, micros(s), micros(e), n) for a, s, e, n in expected)
    assert late and spark.read.parquet(f"{scratch}/out/late").count() == late
    assert spark.read.parquet(f"{scratch}/out/closed").count() > 0


def song_line(track, artist):
    fields = [""] * 26
    fields[0], fields[16] = track, artist
    return ";".join(fields)


@pytest.mark.parametrize("order", ["songs first", "tags first", "mixed"])
def test_songs_get_their_tags_in_any_order(spark, scratch, order):
    songs = [[("T1", "A"), ("T2", "B"), ("T1", "A"), ("", "A")], [("T1", "A"), ("T3", "C"), ("T4", "A"), ("T5", "")]]
    tags = [["A;folk", "B;ska", "A;folk", "A;"], ["A,rock", "B,ska", "D,pop", "C,known"]]
    known = spark.createDataFrame([("A", "known"), ("C", "known"), ("C", "known"), (None, "x")],
                                  "artist_id string, term string")
    files = {("song", i): ["header"] + [song_line(*s) for s in rows] for i, rows in enumerate(songs)}
    files |= {("term", i): ["artist_id" + ";,"[i] + "term"] + rows for i, rows in enumerate(tags)}
    steps = {"songs first": [("song", 0), ("song", 1), ("term", 0), ("term", 1)],
             "tags first": [("term", 1), ("term", 0), ("song", 1), ("song", 0)],
             "mixed": [("song", 1), ("term", 0), ("song", 0), ("term", 1)]}[order]
    for kind in ("song", "term"):
        spark.createDataFrame([], LINES_SCHEMA).write.parquet(f"{scratch}/{kind}")
    for kind, i in steps:
        lines = [(f"{kind}{i}", n, line) for n, line in enumerate(files[kind, i], 1)]
        spark.createDataFrame(lines, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/{kind}")
        tagging.start_tagged_songs(read_line_stream(spark, f"{scratch}/song"), read_line_stream(spark, f"{scratch}/term"),
                                   known, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    got = sorted(map(tuple, tagging.read_tagged_songs(spark, f"{scratch}/out").collect()))
    assert got == [("T1", "A", "folk"), ("T1", "A", "known"), ("T1", "A", "rock"), ("T2", "B", "ska"),
                   ("T3", "C", "known"), ("T4", "A", "folk"), ("T4", "A", "known"), ("T4", "A", "rock")]
