"""Result folders: each catalogue result written as plain text lines.

A count folder holds one line, the bare integer. A ranking folder holds one
line per ranked row in rank order, ``(item,value)``, with no header and no
escaping. Each folder is written as one text file, refusing to replace an
existing folder unless ``mode="overwrite"`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.format import ranking_line, value_text

# Result folder name of each catalogue result, in run order.
RESULT_FOLDERS = {
    "distinct_songs": "distinctSongs",
    "distinct_artists": "distinctArtist",
    "distinct_albums": "distinctAlbum",
    "loudest_songs": "top5LoudestSongs",
    "longest_songs": "top5LongestSongs",
    "fastest_songs": "top5FastestSongs",
    "familiar_artists": "top5FamiliarArtist",
    "hottest_songs": "top5HottestSongs",
    "hottest_artists": "top5HottestArtist",
    "popular_keys": "top5PopularKeys",
    "prolific_artists": "top5ProlificArtist",
    "hottest_genres": "top5HottestGenre",
    "common_title_words": "top5CommonWords",
}

# Count results: query name -> count column.
COUNT_RESULTS = {
    "distinct_songs": "n_songs",
    "distinct_artists": "n_artists",
    "distinct_albums": "n_albums",
}

# Ranking results: query name -> (item column, value column).
RANKING_RESULTS = {
    "loudest_songs": ("track_id", "loudness"),
    "longest_songs": ("track_id", "duration"),
    "fastest_songs": ("track_id", "tempo"),
    "familiar_artists": ("artist_id", "artist_familiarity"),
    "hottest_songs": ("track_id", "song_hotness"),
    "hottest_artists": ("artist_id", "artist_hotness"),
    "popular_keys": ("key", "n_songs"),
    "prolific_artists": ("artist_id", "n_tracks"),
    "hottest_genres": ("term", "mean_hotness"),
    "common_title_words": ("word", "n_occurrences"),
}


def result_lines(query: str, result: DataFrame) -> DataFrame:
    """(line_no, text) lines of one result folder."""
    if query in COUNT_RESULTS:
        return result.select(F.lit(1).alias("line_no"),
                             value_text(COUNT_RESULTS[query]).alias("text"))
    item, value = RANKING_RESULTS[query]
    return result.select(F.col("position").cast("int").alias("line_no"),
                         ranking_line(item, value).alias("text"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write (line_no, text) rows as one text file, in line order.

    Result folders hold at most a handful of lines, so one task writes them.
    """
    (lines.coalesce(1).sortWithinPartitions("line_no").select("text")
          .write.mode(mode).text(path))


def write_result(query: str, result: DataFrame, out_dir: str,
                 mode: str = "errorifexists") -> str:
    """Write one catalogue result into its own folder under ``out_dir``."""
    path = f"{out_dir.rstrip('/')}/{RESULT_FOLDERS[query]}"
    write_lines(result_lines(query, result), path, mode)
    return path
