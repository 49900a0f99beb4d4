"""Streaming jobs: restart without loss or double counting, and equality
with the batch results once every delivery has arrived."""

from __future__ import annotations

import datetime as dt
import os

from tests import fixture
from tonearm.plans import catalogue
from tonearm.sources.typed import typed_songs
from tonearm.streaming import running
from tonearm.streaming.sources import RAW_SONG_SCHEMA, read_song_stream


def _deliveries(spark):
    """The invented fixture rows as raw song rows of two deliveries; the
    second one repeats a row and carries a late row for artist A1."""
    rows = []
    for i, values in enumerate(fixture.song_rows()):
        rec = dict(zip(fixture.SONG_FIELDS, values))
        rec.update(source_file="d1" if i < 5 else "d2", line_no=i + 2,
                   updated_at=dt.datetime(2024, 3, 1 + i), year="2000", mode="1")
        rows.append(rec)
    late = dict(rows[0], artist_hotness="0.01", source_file="d2", line_no=99,
                updated_at=dt.datetime(2024, 1, 1))
    rows.append(late)
    names = RAW_SONG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SONG_SCHEMA)


def _land(df, folder, source_file):
    df.where(df.source_file == source_file).coalesce(1).write.mode("append").parquet(folder)


def test_counts_survive_a_restart(spark, scratch):
    raw = _deliveries(spark)
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    _land(raw, src, "d1")
    running.start_key_counts(read_song_stream(spark, src), out, ckpt).awaitTermination()
    first = {r.key: r.n_songs for r in running.read_result(spark, out).collect()}
    assert first == {"7": 2, "0": 2}
    _land(raw, src, "d2")
    # A new query on the same checkpoint resumes after the first delivery.
    running.start_key_counts(read_song_stream(spark, src), out, ckpt).awaitTermination()
    final = {r.key: r.n_songs for r in running.read_result(spark, out).collect()}
    batch = {r.key: r.n_songs for r in catalogue.key_counts(typed_songs(raw)).collect()}
    assert final == batch


def test_distinct_counts_and_latest_hotness(spark, scratch):
    raw = _deliveries(spark)
    src = os.path.join(scratch, "src")
    _land(raw, src, "d1")
    _land(raw, src, "d2")
    stream = read_song_stream(spark, src)
    running.start_distinct_counts(stream, f"{scratch}/dc", f"{scratch}/c1").awaitTermination()
    got = running.read_result(spark, f"{scratch}/dc").first()
    songs = typed_songs(raw)
    assert (got.n_songs, got.n_artists, got.n_albums) == (
        catalogue.distinct_songs(songs).first()[0], catalogue.distinct_artists(songs).first()[0],
        catalogue.distinct_albums(songs).first()[0])
    running.start_artist_latest_hotness(stream, f"{scratch}/ah", f"{scratch}/c2").awaitTermination()
    latest = {r.artist_id: r.artist_hotness for r in
              running.read_keyed_result(spark, f"{scratch}/ah").collect()}
    assert latest["A1"] == 1.0  # the late 0.01 row never replaces the newer value
    assert set(latest) == {"A1", "A2", "A3", "A5", "A6", "A7"}


def test_word_counts_replace_only_changed_words_over_a_restart(spark, scratch):
    raw = _deliveries(spark)
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "words", "ckpt"))
    for delivery in ("d1", "d2"):
        _land(raw, src, delivery)
        running.start_title_word_counts(read_song_stream(spark, src), out, ckpt).awaitTermination()
    got = {r.word: r.n_occurrences for r in running.read_keyed_result(spark, out).collect()}
    batch = catalogue.title_word_counts(typed_songs(raw)).collect()
    assert got and got == {r.word: r.n_occurrences for r in batch}


def test_ingest_appends_each_row_once(spark, scratch):
    raw = _deliveries(spark)
    src, table, ckpt = (os.path.join(scratch, p) for p in ("src", "t", "c"))
    _land(raw, src, "d1")
    running.start_ingest(read_song_stream(spark, src), table, ckpt).awaitTermination()
    _land(raw, src, "d2")
    running.start_ingest(read_song_stream(spark, src), table, ckpt).awaitTermination()
    running.start_ingest(read_song_stream(spark, src), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == raw.count()


def test_daily_counts_and_top_words_equal_the_batch_results(spark, scratch):
    raw = _deliveries(spark)
    src = os.path.join(scratch, "src")
    _land(raw, src, "d1")
    _land(raw, src, "d2")
    stream = read_song_stream(spark, src)
    for q in running.start_daily_update_counts(stream, f"{scratch}/days", f"{scratch}/c1"):
        q.awaitTermination()
    days = {r.day: (r.n_rows, r.n_tracks) for r in
            running.read_daily_counts(spark, f"{scratch}/days").collect()}
    expected = {}
    tracks: dict = {}
    for r in raw.collect():
        day = r.updated_at.date()
        n_rows, _ = expected.get(day, (0, 0))
        if r.track_id:
            tracks.setdefault(day, set()).add(r.track_id)
        expected[day] = (n_rows + 1, len(tracks.get(day, ())))
    assert days == expected
    running.start_top_title_words(stream, f"{scratch}/top", f"{scratch}/c2").awaitTermination()
    top = [(r.position, r.word, r.n_occurrences) for r in
           running.read_result(spark, f"{scratch}/top").orderBy("position").collect()]
    batch = [(r.position, r.word, r.n_occurrences) for r in
             catalogue.common_title_words(typed_songs(raw)).orderBy("position").collect()]
    assert top == batch


def test_late_row_alerts_add_up_to_the_batch_report(spark, scratch):
    from tonearm.plans.quality import late_row_report
    t = dt.datetime
    # Invented deliveries: d1 reaches 2024-03-10; d2 holds a row one week
    # older (late) and one only hours older (within a day); d3 arrives with
    # d2 in one batch and is judged against both earlier files.
    first = [("d1", 2, "T1", t(2024, 3, 1)), ("d1", 3, "T2", t(2024, 3, 10))]
    second = [("d2", 2, "T3", t(2024, 3, 3)), ("d2", 3, "T4", t(2024, 3, 9, 12)),
              ("d2", 4, "T5", t(2024, 3, 20)), ("d3", 2, "T6", t(2024, 3, 15))]
    names = RAW_SONG_SCHEMA.fieldNames()

    def rows(part):
        out = []
        for f, n, track, ts in part:
            rec = dict.fromkeys(names)
            rec.update(source_file=f, line_no=n, track_id=track, updated_at=ts)
            out.append(tuple(rec[c] for c in names))
        return spark.createDataFrame(out, RAW_SONG_SCHEMA)
    src, alerts, ckpt = (os.path.join(scratch, p) for p in ("src", "alerts", "c"))
    rows(first).coalesce(1).write.mode("append").parquet(src)
    running.start_late_row_alerts(read_song_stream(spark, src), alerts, ckpt).awaitTermination()
    rows(second).coalesce(1).write.mode("append").parquet(src)
    running.start_late_row_alerts(read_song_stream(spark, src), alerts, ckpt).awaitTermination()
    got = sorted((r.track_id, r.batch_id) for r in
                 running.read_late_row_alerts(spark, alerts).collect())
    assert got == [("T3", 1), ("T6", 1)]
    batch = {r.source_file: r.n_late for r in
             late_row_report(rows(first).unionByName(rows(second))).collect()}
    assert sum(batch.values()) == len(got)
