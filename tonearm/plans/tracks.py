"""Reports on the current catalogue's tracks, one row per track id.

The current catalogue is what ``plans.upsert.latest_per_track`` keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.operators.nearest import nearest_points
from tonearm.sinks.tables import settled

SOUND = ("tempo", "loudness", "duration")
HOUR = 3_600_000_000


def similar_sounding_songs(tracks: DataFrame, k: int = 5) -> DataFrame:
    """Each track's ``k`` closest others in tempo, loudness and duration.

    Every measure counts by its standard deviation. Tracks that lack one take no
    part. Tracks with the same three values share one point of the search, which
    needs to know only the first ``k`` + 1 of them.
    """
    heard = tracks.select("track_id", *SOUND).where(
        reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in SOUND)))
    scale = heard.agg(*(f(F.col(c).cast("double")).alias(f"{c}{i}") for c in SOUND
                        for i, f in enumerate((F.avg, F.stddev_pop)))).first()
    at = [(F.col(c).cast("double") - F.lit(scale[f"{c}0"])) / F.lit(scale[f"{c}1"])
          if scale[f"{c}1"] else F.lit(0.0) for c in SOUND]
    heard = settled(heard.select("track_id", *(value.alias(c) for value, c in zip(at, SOUND))), "track-sounds")
    # Each task keeps k + 1 ids of a place at most. Sorting takes long for the few
    # bytes of a track, so the number of tasks doesn't follow these.
    order = Window.partitionBy(*SOUND).orderBy("track_id")
    spread = int(tracks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = (heard.repartition(spread).withColumn("n", F.row_number().over(order))
                  .where(F.col("n") <= k + 1).groupBy(*SOUND)
                  .agg(F.array_sort(F.collect_list("track_id")).alias("ids")))
    places = settled(first.withColumn("at", F.array(*SOUND))
                          .withColumn("point", F.monotonically_increasing_id()), "track-places")
    near = (nearest_points(places, k + 1).select("point", F.explode("near").alias("near"))
            .select(F.col("point").alias("from"), "near.distance", "near.point")
            .join(places.select("point", "ids"), "point")
            .select("from", "distance", F.explode("ids").alias("id")))
    lists = near.groupBy("from").agg(F.slice(F.array_sort(F.collect_list(
        F.struct("distance", "id"))), 1, k + 1).alias("near"))
    asked = heard.join(places.select(*SOUND, F.col("point").alias("from")), [*SOUND]).join(lists, "from")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("track_id")), 1, k)
    return asked.select("track_id", F.posexplode(others).alias("n", "other")).select(
        "track_id", (F.col("n") + 1).alias("position"), F.col("other.id").alias("other_track_id"),
        "other.distance")


def catalogue_rollup(tracks: DataFrame) -> DataFrame:
    """Tracks and mean song hotness by year, key and mode, with all subtotals.

    Null marks a column that is summed over; a missing year counts as 0 and a
    missing key or mode as ''. Subtotals add up the sums of the single groups,
    so the tracks are read once.
    """
    by = ["year", "key", "mode"]
    groups = tracks.select(F.coalesce("year", F.lit(0)).alias("year"), F.coalesce("key", F.lit("")).alias("key"),
                           F.coalesce("mode", F.lit("")).alias("mode"), F.col("song_hotness").cast("double"))
    groups = groups.groupBy(*by).agg(F.count("*").alias("tracks"), F.sum("song_hotness").alias("sum"),
                                     F.count("song_hotness").alias("known"))
    mean = F.when(F.sum("known") > 0, F.sum("sum") / F.sum("known"))
    return groups.cube(*by).agg(F.sum("tracks").alias("n_tracks"), mean.alias("mean_hotness"))


def artist_hotness_as_of(songs: DataFrame) -> DataFrame:
    """Every delivered line with its artist's newest hotness from before its own time.

    Event time decides what is earlier, not the order of delivery; readings of
    the line's own moment don't count. An artist's rows are cut by the hour, and
    each hour starts from the newest reading of the hours before, so an artist
    with a large part of all rows is spread over many tasks.
    """
    lines = songs.select("source_file", "line_no", "track_id", "artist_id", "updated_at", "artist_hotness"
                         ).dropDuplicates(["source_file", "line_no"])
    named = present("artist_id")
    time = F.unix_micros("updated_at")
    reading = F.when(F.col("artist_hotness").isNotNull(), F.struct(
        time.alias("time"), "source_file", "line_no", "artist_hotness", "updated_at"))
    lines = settled(lines.withColumn("time", time).withColumn("hour", F.floor(time / HOUR))
                         .withColumn("reading", F.when(named, reading)), "timed-lines")
    hours = lines.where(named).groupBy("artist_id", "hour").agg(F.max("reading").alias("newest"))
    before = Window.partitionBy("artist_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("artist_id", "hour", F.max("newest").over(before).alias("carried"))
    earlier = Window.partitionBy("artist_id", "hour").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    within = lines.where(named).withColumn("found", F.max("reading").over(earlier))
    known = F.coalesce("found", "carried")
    columns = ["source_file", "line_no", "track_id", "artist_id", "updated_at"]
    told = within.join(hours, ["artist_id", "hour"]).select(
        *columns, known["artist_hotness"].alias("known_hotness"), known["updated_at"].alias("known_at"))
    others = lines.where(~F.coalesce(named, F.lit(False))).select(
        *columns, F.lit(None).cast("float").alias("known_hotness"), F.lit(None).cast("timestamp").alias("known_at"))
    return told.union(others)
