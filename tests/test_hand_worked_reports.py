"""Each report on one small invented catalogue, with rows worked out by hand.

The rows repeat a track with another artist hotness, file one track under two
artists, and have missing ids, albums, keys, years and measures.
"""

from __future__ import annotations

import pytest

from tonearm.plans import artists, distributions, genres, quality, titles

SONGS = [
    ("A", "X", "T1", "Night Song", "7", "1", 0.5, 0.25, 0.5, 120.0, 61.0, -4.0, "1999"),
    ("A", "X", "T1", "Night Song", "7", "1", 0.5, 0.75, 0.5, 120.0, 61.0, -4.0, "1999"),
    ("A", "Y", "T2", "The Night", "7", "0", None, 0.25, 0.75, 125.0, 59.0, -2.0, "2001"),
    ("B", "X", "T3", "Day", "0", "1", 0.25, None, 0.75, 130.0, 60.0, -8.0, "2001"),
    ("B", "", "", "Day Day", "0", "x", 0.5, None, 1.0, 100.0, 10.0, -1.0, "2001"),
    ("", "Y", "T4", "Moon", "", "1", 1.0, 1.0, 0.25, 99.0, 120.0, -3.0, "0"),
    ("C", "Z", "T1", "Night Song", "7", "1", None, 0.5, None, 120.0, 61.0, -4.0, None),
]
SONG_SCHEMA = (
    "artist_id string, album string, track_id string, title string, key string, mode string, "
    "artist_familiarity float, artist_hotness float, song_hotness float, tempo float, "
    "duration float, loudness float, year string")
TERMS = [("A", "rock"), ("A", "rock"), ("A", "pop"), ("B", "rock"), ("D", "folk"), ("A", ""),
         ("", "jazz")]

OF_SONGS = {
    artists.artist_album_counts: [("A", 2), ("B", 1), ("C", 1)],
    artists.album_summary: [("A", "X", 1, 0.5), ("A", "Y", 1, 0.75), ("B", "X", 1, 0.75),
                            ("C", "Z", 1, None)],
    artists.top_songs_per_artist: [("A", 1, "T2", 0.75), ("A", 2, "T1", 0.5), ("B", 1, "T3", 0.75)],
    artists.artist_hotness_spread: [("A", 2, 0.25, 0.75), ("C", 1, 0.5, 0.5)],
    artists.album_artist_counts: [("X", 2, 2), ("Y", 1, 2), ("Z", 1, 1)],
    artists.artist_album_components: [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)],
    distributions.yearly_song_counts: [(1999, 1), (2001, 2)],
    distributions.yearly_hotness: [(1999, 1, 0.5), (2001, 2, 0.75)],
    distributions.tempo_histogram: [(90, 1), (120, 2), (130, 1)],
    distributions.duration_histogram: [(0, 1), (1, 2), (2, 1)],
    distributions.loudness_by_key: [("0", 1, -8.0), ("7", 2, -3.0)],
    distributions.mode_key_counts: [("0", "1", 1), ("7", "0", 1), ("7", "1", 1)],
    titles.title_words_by_decade: [(1990, 1, "NIGHT", 2), (1990, 2, "SONG", 2),
                                   (2000, 1, "DAY", 3), (2000, 2, "NIGHT", 1)],
}
OF_TERMS = {
    genres.genre_artist_counts: [("folk", 1), ("pop", 1), ("rock", 2)],
    genres.term_cooccurrence: [("pop", "rock", 1)],
    genres.artist_term_lists: [("A", ["pop", "rock"]), ("B", ["rock"]), ("D", ["folk"])],
}
OF_BOTH = {
    artists.artist_profile: [("A", 2, 2, 0.5, 0.75, 2), ("B", 1, 1, 0.5, None, 1),
                             ("C", 1, 1, None, 0.5, 0)],
    artists.unmatched_artists: [("C", "songs_only"), ("D", "terms_only")],
    genres.genre_track_counts: [("pop", 2), ("rock", 3)],
    genres.hottest_songs_per_genre: [("pop", 1, "T2", 0.75), ("pop", 2, "T1", 0.5),
                                     ("rock", 1, "T2", 0.75), ("rock", 2, "T3", 0.75),
                                     ("rock", 3, "T1", 0.5)],
    genres.title_words_per_genre: [("pop", 1, "NIGHT", 3), ("pop", 2, "SONG", 2),
                                   ("rock", 1, "DAY", 3), ("rock", 2, "NIGHT", 3),
                                   ("rock", 3, "SONG", 2)],
}


@pytest.fixture(scope="module")
def songs(spark):
    return spark.createDataFrame(SONGS, SONG_SCHEMA)


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "artist_id string, term string")


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def name_of(case) -> str | None:
    return getattr(case, "__name__", None)


@pytest.mark.parametrize("report, expected", OF_SONGS.items(), ids=name_of)
def test_report_of_songs(songs, report, expected):
    assert rows_of(report(songs)) == sorted(expected, key=str)


@pytest.mark.parametrize("report, expected", OF_TERMS.items(), ids=name_of)
def test_report_of_terms(terms, report, expected):
    assert rows_of(report(terms)) == sorted(expected, key=str)


@pytest.mark.parametrize("report, expected", OF_BOTH.items(), ids=name_of)
def test_report_of_songs_and_terms(songs, terms, report, expected):
    assert rows_of(report(songs, terms)) == sorted(expected, key=str)


def test_cells_and_conflicts_of_raw_rows(spark):
    fields = ("track_id", "artist_id", "album", "title", "key", *quality.SONG_MEASURES)
    blank = dict.fromkeys(fields, "1")
    raw = spark.createDataFrame(
        [{**blank, "tempo": "NA", "album": ""}, {**blank, "tempo": "2.5", "album": None},
         {**blank, "tempo": " 1 ", "track_id": ""}, {**blank, "tempo": ""}, blank],
        ", ".join(f"{f} string" for f in fields))
    cells = {r[0]: tuple(r)[1:] for r in quality.song_quality_report(raw).collect()}
    assert cells["tempo"] == (5, 0, 1, 1, 3)
    assert cells["album"] == (5, 1, 1, 0, 3)
    assert cells["track_id"] == (5, 0, 1, 0, 4)
    assert rows_of(quality.conflicting_track_values(raw)) == [("1", "tempo", 2, 1.0, 2.5)]
