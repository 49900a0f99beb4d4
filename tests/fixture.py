"""A hand-sized catalogue whose results are worked out by hand.

Rows are invented for the tests. They carry a duplicate line, an empty
track id, an empty artist id, ``NA``/``nan``/``NaN`` measures, a confidence
of exactly 0.7, a title opening with ``"``, punctuation, digits and ``ß``.
"""

from __future__ import annotations

SONG_FIELDS = (
    "track_id", "duration", "loudness", "tempo", "key", "key_confidence",
    "artist_id", "artist_familiarity", "artist_hotness", "album", "title", "song_hotness",
)

SONG_LINES = """\
T1;200.5;-5.5;120;7;0.9;A1;0.75;1.25;Hits;Love Me (Album Version);1.0
T1;200.5;-5.5;120;7;0.9;A1;0.75;1.25;Hits;Love Me (Album Version);1.0
T2;300;0.5;90.25;7;0.7;A1;0.75;1.0;Hits;Don't Love the Night;1.0
T3;NA;-12;200;0;0.701;A2;0.5;0.5;Hits;Rock-n-Roll 99;nan
T4;100;-1;0;0;0.8;A3;;0.25;;Straße of LOVE;NaN
T5;400;-3;150;2;NA;A4;0.25;NA;Live;"The Night  Song;0.5
T6;50;-7;60;;0.95;A5;1.0;0;Live;My Song;0.25
;999;9;999;9;1.0;A6;0.125;0.75;Demo;My Version;0.875
T7;250;-2;110;4;0.75;;0.875;0.875;Demo;The Night;
T8;150;-4;100;11;0.75;A7;0.375;0.125;Solo;Me;0.125"""

TERM_LINES = """\
A1,rock,x
A2,rock,x
A2,rock,x
A3,folk,x
A1,pop,x
A5,pop,x
A6,piano rock,x
A4,jazz,x
A9,ska,x
,blues,x
A6,,x"""


def song_rows() -> list[tuple]:
    return [tuple(line.split(";")) for line in SONG_LINES.splitlines()]


def term_rows() -> list[tuple]:
    return [tuple(line.split(",")[:2]) for line in TERM_LINES.splitlines()]


def songs_df(spark):
    schema = ", ".join(f"{c} string" for c in SONG_FIELDS)
    return spark.createDataFrame(song_rows(), schema)


def terms_df(spark):
    return spark.createDataFrame(term_rows(), "artist_id string, term string")


# Expected results, in rank order.
EXPECTED = {
    "distinct_songs": [(8,)],
    "distinct_artists": [(7,)],
    "distinct_albums": [(6,)],
    "loudest_songs": [("T2", 0.5), ("T4", -1.0), ("T7", -2.0), ("T5", -3.0), ("T8", -4.0)],
    "longest_songs": [("T5", 400.0), ("T2", 300.0), ("T7", 250.0), ("T1", 200.5), ("T8", 150.0)],
    "fastest_songs": [("T3", 200.0), ("T5", 150.0), ("T1", 120.0), ("T7", 110.0), ("T8", 100.0)],
    "familiar_artists": [("A5", 1.0), ("A1", 0.75), ("A2", 0.5), ("A7", 0.375), ("A4", 0.25)],
    "hottest_songs": [("T1", 1.0), ("T2", 1.0), ("T5", 0.5), ("T6", 0.25), ("T8", 0.125)],
    "hottest_artists": [("A1", 1.25), ("A1", 1.0), ("A6", 0.75), ("A2", 0.5), ("A3", 0.25)],
    "popular_keys": [("0", 2), ("7", 2), ("11", 1), ("4", 1), ("9", 1)],
    "prolific_artists": [("A1", 2), ("A2", 1), ("A3", 1), ("A4", 1), ("A5", 1)],
    "hottest_genres": [("rock", 0.8125), ("piano rock", 0.75), ("pop", 0.75), ("folk", 0.25)],
    "common_title_words": [("LOVE", 4), ("ME", 3), ("NIGHT", 3), ("VERSION", 3), ("ALBUM", 2)],
}
