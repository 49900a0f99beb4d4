"""Reports on small catalogues with answers worked out by hand."""

from __future__ import annotations

from tonearm.plans import distributions, genres, intake, quality


def test_tag_variants_fold_case_and_white_space_by_character(spark):
    # Tags made up for the test: dotted capital I, final sigma, wide space.
    terms = ["İndie", "indie", "ΟΣ", "οσ", "　rock", "Rock", "solo"]
    frame = spark.createDataFrame([("A", t) for t in terms], "artist_id string, term string")
    got = {r.canonical: r.n_spellings for r in genres.term_variant_report(frame).collect()}
    assert got == {"indie": 2, "οσ": 2, "rock": 2}


def test_histograms_keep_huge_values_apart(spark):
    songs = spark.createDataFrame([("T1", 3e12, 1e30), ("T2", 125.0, 61.0), ("T3", 121.0, 59.0)],
                                  "track_id string, tempo float, duration float")
    assert sorted(map(tuple, distributions.tempo_histogram(songs).collect()), key=str) == [
        (120, 2), (None, 1)]
    assert sorted(map(tuple, distributions.duration_histogram(songs).collect()), key=str) == [
        (0, 1), (1, 1), (None, 1)]


def test_duplicate_rows_per_file(spark):
    rows = [("f1", 2, "T1"), ("f1", 2, "T1"), ("f1", 3, "T2"), ("f2", 2, "T1"), ("f2", 3, ""),
            ("f2", 4, "T1"), ("f3", 2, "T9")]
    got = quality.duplicate_row_report(
        spark.createDataFrame(rows, "source_file string, line_no long, track_id string"))
    assert sorted(map(tuple, got.collect())) == [
        ("f1", 3, 2, 1, 0), ("f2", 3, 3, 0, 2), ("f3", 1, 1, 0, 0)]


def test_every_delivered_line_has_one_fate(spark):
    # Lines made up for the test.
    good = ";".join(f"v{i}" for i in range(26))
    lines = ["anything", "", "\r", good + "\r", good + ";more", ";".join([""] * 26),
             good.replace("v16", ""), good.replace("v0;", " ;")]
    frame = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)] + [("g", 1, "")],
                                  "file_name string, line_no long, line string")
    judged = intake.judged_lines(frame)
    assert sorted(map(tuple, intake.intake_counts(judged).collect())) == [
        ("f", 8, 2, 1, 2, 2), ("g", 1, 0, 0, 0, 0)]
    assert {r.track_id for r in intake.loaded_songs(judged).collect()} == {"v0", " "}
    assert [r.reason for r in intake.quarantined_lines(judged).orderBy("line_no").collect()] == [
        "wrong_width", "no_id", "no_id"]


def test_recordings_under_several_track_ids(spark):
    rows = [("T1", "A", "Straße (live)", 100.0), ("T2", "A", "STRASSE LIVE!", 102.0),
            ("T3", "A", "strasse live", 104.0), ("T4", "A", "strasse live", 106.5),
            ("T5", "A", "strasse", 100.0), ("T6", "B", "strasse live", 100.0), ("T7", "A", "!", 1.0),
            ("T8", "A", None, 1.0), ("T9", "B", "Strasse-Live", None), ("", "B", "strasse live", 100.0)]
    tracks = spark.createDataFrame(rows, "track_id string, artist_id string, title string, duration float")
    assert sorted(map(tuple, intake.duplicate_recordings(tracks).collect())) == [
        ("T1", "T1", 3), ("T2", "T1", 3), ("T3", "T1", 3)]
