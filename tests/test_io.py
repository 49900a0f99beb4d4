"""Readers and writers: delivered files, result folders, the batch run."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql.utils import AnalysisException

from tests import fixture
from tonearm.plans import report
from tonearm.sinks.results import RESULT_FOLDERS
from tonearm.sources import delimited
from tonearm.sources.delimited import SONG_FILE_FIELDS, USED_SONG_FIELDS

SONG_FILE_HEADER = ";".join(SONG_FILE_FIELDS)


def _song_file_line(values: tuple) -> str:
    """Spread the twelve used fields over the 26 positions of a song file."""
    by_name = dict(zip(fixture.SONG_FIELDS, values))
    return ";".join(by_name.get(f, f"x{i}") for i, f in enumerate(SONG_FILE_FIELDS))


def _write(path: str, text: str, compress: bool = False) -> None:
    data = text.encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def test_song_files_plain_and_gzip(spark, scratch):
    rows = fixture.song_rows()
    lines = [SONG_FILE_HEADER] + [_song_file_line(r) for r in rows]
    folder = os.path.join(scratch, "songs")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), "\n".join(lines[:6]) + "\n")
    _write(os.path.join(folder, "b.csv.gz"),
           "\n".join([SONG_FILE_HEADER] + lines[6:]) + "\n\n", compress=True)
    got = delimited.read_song_files(spark, folder).select(*USED_SONG_FIELDS).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_a_file_that_starts_with_an_empty_line_keeps_all_its_data(spark, scratch):
    rows = fixture.song_rows()
    lines = [_song_file_line(r) for r in rows]
    folder = os.path.join(scratch, "songs")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), "\n" + "\n".join(lines[:6]) + "\n")
    _write(os.path.join(folder, "b.csv.gz"), "\n\n" + "\n".join(lines[6:]), compress=True)
    _write(os.path.join(folder, "c.csv"), "\n")
    _write(os.path.join(folder, "d.csv"), "")
    got = delimited.read_song_files(spark, folder).select(*USED_SONG_FIELDS).collect()
    assert sorted(tuple(r) for r in got) == sorted(rows)


def test_song_lines_table(spark):
    # Invented file lines: a header, a carriage return, a blank, a short and a long line.
    lines = [
        ("f1", 1, SONG_FILE_HEADER),
        ("f1", 2, _song_file_line(fixture.song_rows()[0]) + "\r"),
        ("f1", 3, ""),
        ("f1", 4, "T9;short"),
        ("f1", 5, _song_file_line(fixture.song_rows()[2]) + ";extra;extra"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in delimited.parse_song_lines(df).collect()}
    assert sorted(got) == [2, 4, 5]
    assert tuple(got[2][c] for c in USED_SONG_FIELDS) == fixture.song_rows()[0]
    assert got[4].track_id == "T9" and got[4].duration is None
    assert tuple(got[5][c] for c in USED_SONG_FIELDS) == fixture.song_rows()[2]


def test_term_lines_pick_delimiter_per_file(spark):
    # Invented tag-file lines in a ','-file and a ';'-file.
    lines = [
        ("c", 1, "artist_id,term,freq,weight"), ("c", 2, "A1,rock,0.5,0.5"),
        ("c", 3, "A2,rock, pop,0.1,0.1"), ("c", 4, "artist_id,term,freq,weight"),
        ("c", 5, "A3"), ("c", 6, ""),
        ("s", 1, "artist_id;term;freq;weight"), ("s", 2, "A4;indie, rock;0.2;0.2"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = sorted((r.file_name, r.line_no, r.artist_id, r.term)
                 for r in delimited.parse_term_lines(df).collect())
    assert got == [("c", 2, "A1", "rock"), ("c", 3, "A2", "rock"), ("c", 5, "A3", None),
                   ("s", 2, "A4", "indie, rock")]


def test_term_files_with_wrong_delimiter_fail(spark, scratch):
    folder = os.path.join(scratch, "terms")
    os.makedirs(folder)
    _write(os.path.join(folder, "ok.csv"), "artist_id,term\nA1,rock\n")
    _write(os.path.join(folder, "bad.csv"), "artist_id|term\nA1|rock\n")
    with pytest.raises(delimited.NoUsableTagRows):
        delimited.read_term_files(spark, folder)


def test_batch_run_writes_folders_and_summary(spark, scratch):
    songs, terms = fixture.songs_df(spark), fixture.terms_df(spark)
    out = os.path.join(scratch, "run")
    summary = report.run_catalogue_report(songs, terms, out)
    assert sorted(os.listdir(out)) == sorted([*RESULT_FOLDERS.values(), "summary"])
    lines = spark.read.text(os.path.join(out, "top5HottestGenre")).collect()
    assert [r.value for r in lines] == ["(rock,0.8125)", "(piano rock,0.75)", "(pop,0.75)",
                                        "(folk,0.25)"]
    assert [r.value for r in spark.read.text(os.path.join(out, "distinctSongs")).collect()] == ["8"]
    assert [r.value for r in spark.read.text(os.path.join(out, "top5LoudestSongs")).collect()][0] \
        == "(T2,0.5)"
    assert summary.count() == 3 + 5 * 9 + 4
    row = summary.where("query = 'hottest_artists' AND position = 1").first()
    assert (row.item, row.value) == ("A1", 1.25)
    with pytest.raises(AnalysisException):
        report.run_catalogue_report(songs, terms, out)
    report.run_catalogue_report(songs, terms, out, mode="overwrite")


def test_batch_run_rejects_unusable_tags(spark, scratch):
    bad = spark.createDataFrame([("A1,rock", None)], "artist_id string, term string")
    with pytest.raises(delimited.NoUsableTagRows):
        report.run_catalogue_report(fixture.songs_df(spark), bad, os.path.join(scratch, "x"))


def test_batch_run_stops_at_the_first_failure(spark, scratch):
    songs, terms = fixture.songs_df(spark), fixture.terms_df(spark)
    out = os.path.join(scratch, "run")
    os.makedirs(os.path.join(out, RESULT_FOLDERS["loudest_songs"]))
    with pytest.raises(AnalysisException):
        report.run_catalogue_report(songs, terms, out, parallel_jobs=1)
    assert "summary" not in os.listdir(out)
    assert RESULT_FOLDERS["common_title_words"] not in os.listdir(out)


def test_term_files_with_a_forced_delimiter(spark, scratch):
    folder = os.path.join(scratch, "pipes")
    os.makedirs(folder)
    _write(os.path.join(folder, "p.csv"), "artist_id|term\nA1|rock, pop\nA2|jazz\n")
    got = sorted((r.artist_id, r.term) for r in
                 delimited.read_term_files(spark, folder, sep="|").collect())
    assert got == [("A1", "rock, pop"), ("A2", "jazz")]


def test_threshold_compares_in_the_column_type(spark):
    from tonearm.operators.filters import above_threshold
    df = spark.createDataFrame([(0.7,), (0.8,), (0.81,)], "x float")
    assert [r.x for r in above_threshold(df, "x", 0.7).collect()] == [
        pytest.approx(0.8), pytest.approx(0.81)]
    assert [r.x for r in above_threshold(df, "x", 0.8).collect()] == [pytest.approx(0.81)]


def test_loading_jobs_write_tables_and_quarantine(spark, scratch):
    from pyspark.sql import functions as F

    from tests.conftest import sample
    from tonearm.plans import jobs
    folder = sample("odd")
    out = os.path.join(scratch, "load")
    typed = jobs.load_songs_typed(spark, folder, out_dir=out)
    raw_rows = spark.read.parquet(os.path.join(folder, "song_info.parquet")).count()
    assert spark.read.parquet(os.path.join(out, "songs_typed")).count() == raw_rows == typed.count()
    invalid = spark.read.parquet(os.path.join(out, "invalid_measure_counts")).first()
    raw = spark.read.parquet(os.path.join(folder, "song_info.parquet"))
    for c in ("duration", "song_hotness"):
        expected = raw.where((F.col(c) != "") & F.col(f"`{c}`").isNotNull()).count() \
            - typed.where(F.col(c).isNotNull()).count()
        assert invalid[c] == expected
    jobs.load_terms_clean(spark, folder, out_dir=out)
    clean = spark.read.parquet(os.path.join(out, "terms_clean")).count()
    held = spark.read.parquet(os.path.join(out, "terms_quarantine")).count()
    assert clean + held == spark.read.parquet(os.path.join(folder, "artist_terms.parquet")).count()
    assert held > 0


def test_any_first_line_is_a_header_and_gives_the_delimiter(spark, scratch):
    # File names, headers and rows are made up for the test.
    os.makedirs(os.path.join(scratch, "terms"))
    _write(os.path.join(scratch, "terms", "a.txt"), "artist;term\nA1;rock, hard\nA2;jazz\n")
    _write(os.path.join(scratch, "terms", "b.txt.gz"), "artist,term\nA3,folk\n\nartist,term\n",
           compress=True)
    got = delimited.read_term_files(spark, os.path.join(scratch, "terms"))
    assert sorted((r.artist_id, r.term) for r in got.collect()) == [
        ("A1", "rock, hard"), ("A2", "jazz"), ("A3", "folk")]
    os.makedirs(os.path.join(scratch, "songs"))
    rows = fixture.song_rows()
    _write(os.path.join(scratch, "songs", "a.csv"),
           "\n".join(["other;names"] + [_song_file_line(r) for r in rows]))
    got = delimited.read_song_files(spark, os.path.join(scratch, "songs"))
    assert sorted(tuple(r) for r in got.select(*USED_SONG_FIELDS).collect()) == sorted(rows)


def test_delivered_text_files_give_the_same_results_as_tables(spark, scratch):
    from tonearm.plans import jobs
    songs, terms, out = (os.path.join(scratch, x) for x in ("songs", "terms", "out"))
    os.makedirs(songs)
    os.makedirs(terms)
    lines = [_song_file_line(r) for r in fixture.song_rows()]
    _write(os.path.join(songs, "a.csv"), "\n".join([SONG_FILE_HEADER] + lines[:5]))
    _write(os.path.join(songs, "b.csv.gz"), "\n".join([SONG_FILE_HEADER] + lines[5:]), compress=True)
    tags = [r[:2] for r in fixture.term_rows()]
    _write(os.path.join(terms, "t.csv"),
           "\n".join(["artist_id;term"] + [f"{a or ''};{t or ''}" for a, t in tags]))
    got = jobs.report_deliveries(spark, songs, terms, out)
    song_table = spark.createDataFrame(fixture.song_rows(), ", ".join(
        f"{c} string" for c in fixture.SONG_FIELDS))
    term_table = spark.createDataFrame(tags, "artist_id string, term string")
    expected = report.run_catalogue_report(song_table, term_table, os.path.join(scratch, "tables"))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    for folder in RESULT_FOLDERS.values():
        text = spark.read.text(os.path.join(out, folder)).collect()
        assert text and text == spark.read.text(os.path.join(scratch, "tables", folder)).collect()
