"""Parsing of delivered delimited files.

Song files are ``;``-delimited with a header line of 26 field names and no
quoting: a ``"`` is an ordinary character, and a ``;`` inside a title shifts
the later fields, which are then taken as they fall. Tag files use ``,`` or
``;``, whichever their header line uses first.

The parsers work on a table of physical lines (file_name, line_no, line),
which is how new deliveries are staged, and the file readers turn a folder
of files (plain or compressed) into such lines first. Splitting and field
selection are built-in expressions; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.operators.joins import lookup_join

# Field names of a delivered song file, in file order.
SONG_FILE_FIELDS = (
    "track_id", "song_id", "artist_name", "year", "mode", "duration", "loudness",
    "tempo", "key", "key_confidence", "time_signature", "time_signature_confidence",
    "mode_confidence", "end_of_fade_in", "start_of_fade_out", "danceability",
    "artist_id", "artist_mbid", "artist_location", "artist_familiarity",
    "artist_hotness", "release_id", "album", "song_mbid", "title", "song_hotness",
)

# The twelve fields the catalogue uses, in output order.
USED_SONG_FIELDS = (
    "track_id", "duration", "loudness", "tempo", "key", "key_confidence",
    "artist_id", "artist_familiarity", "artist_hotness", "album", "title",
    "song_hotness",
)


class NoUsableTagRows(ValueError):
    """A non-empty tag delivery produced no row with an artist id and a term."""


def _strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def parse_song_lines(lines: DataFrame) -> DataFrame:
    """One row per data line of the song files, the twelve used fields as text.

    Line 1 of each file (its header) and empty lines give no row. Fields
    missing from a short line are NULL; extra fields are ignored.
    """
    text = _strip_cr(F.col("line"))
    data = (lines.select("file_name", "line_no", text.alias("_line"))
                 .where((F.col("line_no") != 1) & (F.col("_line") != "")))
    fields = F.split("_line", ";", -1)
    return data.select(
        "file_name", "line_no",
        *[F.get(fields, SONG_FILE_FIELDS.index(name)).alias(name) for name in USED_SONG_FIELDS])


def parse_term_lines(lines: DataFrame, sep: str | None = None) -> DataFrame:
    """One row per data line of the tag files: (artist_id, term), as text.

    Each file's delimiter is the first ``,`` or ``;`` of its line 1 unless
    ``sep`` forces one for every file. Lines meet their file's header through
    a size-checked broadcast of the one-row-per-file header table. Line 1, empty lines and repeats of
    line 1 inside the file give no row. A tag holding ``, `` in a ``,`` file
    is cut at the comma.
    """
    found = F.regexp_extract("line", "[,;]", 0) if sep is None else F.lit(sep)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header"), found.alias("_sep"))
    body = (lookup_join(lines.where((F.col("line_no") != 1) & (F.col("line") != "")),
                        headers, "file_name", "left")
            .where(F.col("_header").isNull() | (F.col("line") != F.col("_header"))))
    if sep is not None and sep not in (",", ";"):
        fields = F.split("line", _quote_regex(sep), -1)
    else:
        fields = F.when(F.col("_sep") == ";", F.split("line", ";", -1)).otherwise(
            F.split("line", ",", -1))
    return body.select("file_name", "line_no",
                       F.get(fields, 0).alias("artist_id"), F.get(fields, 1).alias("term"))


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def check_term_files(rows: DataFrame) -> DataFrame:
    """Raise when a file with data lines yields no usable (artist, term) row.

    Runs one aggregation over the parsed rows; at most a few offending file
    names reach the driver.
    """
    per_file = rows.groupBy("file_name").agg(
        F.count_if(present("artist_id") & present("term")).alias("_usable"))
    bad = per_file.where(F.col("_usable") == 0).select("file_name").limit(5).collect()
    if bad:
        names = ", ".join(r.file_name for r in bad)
        raise NoUsableTagRows(f"tag files without a usable row (wrong delimiter?): {names}")
    return rows


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of the files under ``path``, plain or compressed.

    The first line of each file is its header, whatever it says, and has
    ``line_no`` 1. The others, without empty lines, have no number: Spark
    reads parts of a file side by side.
    """
    name = F.col("_metadata.file_path").alias("file_name")
    # A file's first part is read in order by one task, so its first line has
    # the smallest row id there.
    line = F.struct(F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    filled = F.when(F.col("value").rlike("[^\\x00-\\x20]"), line)
    firsts = (spark.read.text(path)
                   .select(name, F.col("_metadata.file_block_start").alias("start"), line.alias("line"),
                           filled.alias("filled"))
                   .where("start = 0").groupBy("file_name")
                   .agg(F.min("line")["line"].alias("line"), F.min("filled").alias("filled")))
    # The CSV reader skips each file's first line, after any empty ones. Where
    # the header itself is empty, the line that it skips is data. Lines stay
    # whole, as no text holds the separator.
    header = F.struct(F.lit(1).cast("bigint").alias("line_no"), "line")
    skipped = F.when(~F.col("line").rlike("[^\\x00-\\x20]"),
                     F.struct(F.lit(None).cast("bigint").alias("line_no"), F.col("filled.line").alias("line")))
    starts = firsts.select("file_name", F.explode(F.array(header, skipped)).alias("found")).where(
        "found.line IS NOT NULL").select("file_name", "found.*")
    body = (spark.read.schema("line string")
                 .options(header=True, enforceSchema=True, sep="\u0001", quote="",
                          maxCharsPerColumn=-1)
                 .csv(path).select(name, F.lit(None).cast("bigint").alias("line_no"), "line")
                 .where(F.col("line") != ""))
    return starts.unionByName(body)


def read_song_files(spark: SparkSession, path: str) -> DataFrame:
    """Song rows of every delivered song file under ``path``."""
    lines = read_lines(spark, path).where("line_no IS NULL")
    return (parse_song_lines(lines.withColumn("line_no", F.lit(2).cast("bigint")))
            .withColumn("line_no", F.lit(None).cast("bigint")))


def read_term_files(spark: SparkSession, path: str, check: bool = True,
                    sep: str | None = None) -> DataFrame:
    """Tag rows of every delivered tag file under ``path``.

    A file's delimiter is the first ``,`` or ``;`` of its first line, or
    ``sep``; later copies of that line are skipped.
    """
    lines = read_lines(spark, path).withColumn(
        "line_no", F.coalesce("line_no", F.lit(2).cast("bigint")))
    rows = parse_term_lines(lines, sep).withColumn("line_no", F.lit(None).cast("bigint"))
    return check_term_files(rows) if check else rows
