"""Data-quality and delivery reports over the raw song rows.

Deliveries are the source files; they arrive in ascending (binary) order of
their names, and ``updated_at`` is the event time of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.values import SONG_MEASURES, invalid_measure, measure, present
from tonearm.operators.joins import lookup_join

# Columns the quality report covers, in report order.
QUALITY_COLUMNS = (
    "track_id", "artist_id", "album", "title", "key",
    *SONG_MEASURES,
)

# Measures checked for disagreeing values within one track.
CONFLICT_MEASURES = ("duration", "loudness", "tempo", "song_hotness", "artist_hotness")


def song_quality_report(raw: DataFrame) -> DataFrame:
    """Per column: rows, null, empty, invalid and usable cells.

    One pass over the rows computes every count; the one-row result is then
    turned into one row per column.
    """
    aggs = []
    for c in QUALITY_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if(F.col(c) == F.lit("")).alias(f"{c}__empty")]
        if c in SONG_MEASURES:
            aggs.append(F.count_if(invalid_measure(c)).alias(f"{c}__invalid"))
    wide = raw.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    per_column = [
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("n_null"),
                 F.col(f"{c}__empty").alias("n_empty"),
                 (F.col(f"{c}__invalid") if c in SONG_MEASURES
                  else F.lit(0).cast("bigint")).alias("n_invalid"))
        for c in QUALITY_COLUMNS
    ]
    long = wide.select("n_rows", F.explode(F.array(*per_column)).alias("_c"))
    return long.select(
        "_c.column_name", "n_rows", "_c.n_null", "_c.n_empty", "_c.n_invalid",
        (F.col("n_rows") - F.col("_c.n_null") - F.col("_c.n_empty")
         - F.col("_c.n_invalid")).alias("n_ok"))


def conflicting_track_values(raw: DataFrame) -> DataFrame:
    """(track, measure) pairs where the track's rows hold 2+ distinct values."""
    long = raw.where(present("track_id")).select(
        "track_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), measure(c).alias("value"))
                            for c in CONFLICT_MEASURES])).alias("_m"))
    values = (long.select("track_id", "_m.column_name", "_m.value")
                  .where(F.col("value").isNotNull()).distinct())
    return (values.groupBy("track_id", "column_name")
                  .agg(F.count(F.lit(1)).alias("n_values"),
                       F.min("value").alias("min_value"),
                       F.max("value").alias("max_value"))
                  .where(F.col("n_values") >= 2))


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, repeated rows, and rows whose
    track already arrived in an earlier file.

    Rows of the same line of a file are copies of each other, so a file has as
    many distinct rows as line numbers. Both counts only shuffle what one
    grouping leaves of the narrow key columns.
    """
    lines = raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_rows"))
    per_file = lines.groupBy("source_file").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    tracks = (raw.where(present("track_id")).groupBy("track_id", "source_file")
                 .agg(F.count(F.lit(1)).alias("_rows")))
    first = F.min("source_file").over(Window.partitionBy("track_id"))
    known = (tracks.select("source_file", "_rows", first.alias("_first"))
                   .where(F.col("_first") < F.col("source_file"))
                   .groupBy("source_file").agg(F.sum("_rows").alias("n_known_tracks")))
    return per_file.join(known, "source_file", "left").select(
        "source_file", "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        F.coalesce("n_known_tracks", F.lit(0)).cast("bigint").alias("n_known_tracks"))


def delivery_load_stats(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct present tracks, event-time range."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(present("track_id"), F.col("track_id"))).alias("n_tracks"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"))


def late_row_report(raw: DataFrame, allowed_lateness: str = "1 day") -> DataFrame:
    """Per source file: rows, and rows older than the file's watermark.

    A file's watermark is the newest event time of all earlier files less
    the allowed lateness. Watermarks are computed on one row per file; the
    per-row check is a join with that lookup, broadcast after its size is
    checked, so a file holding a third of all rows is never sent to one task.
    """
    per_file = raw.groupBy("source_file").agg(F.max("updated_at").alias("_max"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_file.select(
        "source_file",
        (F.max("_max").over(earlier) - F.expr(f"INTERVAL {allowed_lateness}")).alias("_mark"))
    return (lookup_join(raw.select("source_file", "updated_at"), marks, "source_file")
               .groupBy("source_file")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col("updated_at") < F.col("_mark")).alias("n_late")))


def delivery_merge_report(raw: DataFrame) -> DataFrame:
    """Per source file, what merging it into the current catalogue does.

    Lines are taken once per (source_file, line_no) and ordered by delivery
    (source file, then line number). A line with a present track id is
    ``new`` when no earlier line carried the track, ``replacing`` when it is
    newer (updated_at, then source file, then line number) than every
    earlier line of the track, and ``stale`` otherwise: a late line the
    catalogue keeps out. Lines without a track id are counted apart.
    """
    lines = raw.select("source_file", "line_no", "track_id", "updated_at") \
               .dropDuplicates(["source_file", "line_no"])
    key = F.struct("updated_at", "source_file", "line_no")
    earlier = (Window.partitionBy("track_id").orderBy("source_file", "line_no")
                     .rowsBetween(Window.unboundedPreceding, -1))
    tracked = (lines.where(present("track_id"))
                    .withColumn("_best", F.max(key).over(earlier))
                    .select("source_file",
                            F.when(F.col("_best").isNull(), "new")
                             .when(key > F.col("_best"), "replacing")
                             .otherwise("stale").alias("_kind")))
    per_file = tracked.groupBy("source_file").agg(
        F.count_if(F.col("_kind") == "new").alias("n_new"),
        F.count_if(F.col("_kind") == "replacing").alias("n_replacing"),
        F.count_if(F.col("_kind") == "stale").alias("n_stale"))
    totals = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.coalesce(present("track_id"), F.lit(False))).alias("n_without_track"))
    zero = F.lit(0).cast("bigint")
    return (totals.join(per_file, "source_file", "left")
                  .select("source_file", "n_lines",
                          F.coalesce("n_new", zero).alias("n_new"),
                          F.coalesce("n_replacing", zero).alias("n_replacing"),
                          F.coalesce("n_stale", zero).alias("n_stale"),
                          "n_without_track"))


# Measures compared between consecutive versions of a track.
VERSIONED_MEASURES = ("duration", "loudness", "tempo", "song_hotness", "artist_hotness")


def track_version_history(raw: DataFrame) -> DataFrame:
    """Every delivered version of every present track, in event-time order.

    Versions are distinct (source_file, line_no) lines, ordered as the
    catalogue orders them (updated_at, then source file, then line number).
    ``changed`` lists the measures (and the title) whose value differs from
    the previous version, comparing missing values as equal; it is empty for
    a track's first version. The window is per track, so each group is one
    track's few versions.
    """
    lines = (raw.where(present("track_id"))
                .dropDuplicates(["source_file", "line_no"])
                .select("track_id", "source_file", "line_no", "updated_at", "title",
                        *[measure(c).alias(c) for c in VERSIONED_MEASURES]))
    order = Window.partitionBy("track_id").orderBy("updated_at", "source_file", "line_no")
    compared = ("title", *VERSIONED_MEASURES)
    has_previous = F.lag(F.lit(1)).over(order).isNotNull()
    versioned = lines.select(
        "track_id", "source_file", "line_no", "updated_at",
        F.row_number().over(order).cast("int").alias("version"),
        *[(has_previous & ~F.lag(c).over(order).eqNullSafe(F.col(c))).alias(f"_d_{c}")
          for c in compared])
    changes = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull())
    return versioned.select("track_id", "version", "source_file", "line_no", "updated_at",
                            F.coalesce(changes, F.array().cast("array<string>"))
                            .alias("changed"))
