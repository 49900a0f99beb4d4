"""Per-artist and per-album statistics.

All inputs are typed song rows (``sources.typed.typed_songs``) and raw tag
rows. Ids are compared exactly as given; an id is present when it is
non-null and non-empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.operators.aggregates import count_distinct_by
from tonearm.operators.components import connected_components
from tonearm.operators.ranking import top_k_per_group, top_k_with_ties
from tonearm.plans.catalogue import DEFAULT_K, artist_track_counts
from tonearm.sinks.tables import settled
from tonearm.sources.typed import term_pairs


def _present_or_null(c: str):
    return F.when(present(c), F.col(c))


def artist_profile(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per artist id present in the song rows.

    Distinct tracks and albums, largest familiarity and hotness, and the
    number of distinct genre terms the artist holds (0 if none).
    """
    profile = (songs.where(present("artist_id"))
                    .groupBy("artist_id")
                    .agg(F.count_distinct(_present_or_null("track_id")).alias("n_tracks"),
                         F.count_distinct(_present_or_null("album")).alias("n_albums"),
                         F.max("artist_familiarity").alias("max_familiarity"),
                         F.max("artist_hotness").alias("max_hotness")))
    n_terms = (term_pairs(terms).distinct()
                                .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_terms")))
    return (profile.join(n_terms, "artist_id", "left")
                   .select("artist_id", "n_tracks", "n_albums", "max_familiarity",
                           "max_hotness", F.coalesce("n_terms", F.lit(0)).alias("n_terms")))


def artist_album_counts(songs: DataFrame) -> DataFrame:
    """Distinct non-empty album names per artist; sums to the album count."""
    rows = songs.where(present("artist_id") & present("album"))
    return count_distinct_by(rows, "artist_id", "album", "n_albums")


def album_summary(songs: DataFrame) -> DataFrame:
    """Per (artist, album): distinct present tracks and top song hotness."""
    return (songs.where(present("artist_id") & present("album"))
                 .groupBy("artist_id", "album")
                 .agg(F.count_distinct(_present_or_null("track_id")).alias("n_tracks"),
                      F.max("song_hotness").alias("max_song_hotness")))


def top_songs_per_artist(songs: DataFrame, k: int = 3) -> DataFrame:
    """Each artist's k hottest distinct (track, hotness) pairs."""
    triples = (songs.where(present("artist_id") & present("track_id")
                           & F.col("song_hotness").isNotNull())
                    .select("artist_id", "track_id", "song_hotness").distinct())
    return top_k_per_group(triples, "artist_id", "song_hotness", "track_id", k)


def prolific_artists_with_ties(songs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every artist ranked at most k by distinct tracks, ties kept."""
    ranked = top_k_with_ties(artist_track_counts(songs), "n_tracks", "artist_id", k)
    return ranked.select("artist_id", "rank", "n_tracks")


def artist_hotness_spread(songs: DataFrame) -> DataFrame:
    """Per artist: distinct valid hotness values and their range."""
    return (songs.where(present("artist_id") & F.col("artist_hotness").isNotNull())
                 .groupBy("artist_id")
                 .agg(F.count_distinct("artist_hotness").alias("n_values"),
                      F.min("artist_hotness").alias("min_hotness"),
                      F.max("artist_hotness").alias("max_hotness")))


def unmatched_artists(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Artist ids found in only one of the song rows and the tag rows."""
    in_songs = songs.where(present("artist_id")).select("artist_id").distinct()
    raw_terms = terms.where(present("artist_id")).select("artist_id").distinct()
    both = (in_songs.withColumn("_s", F.lit(True))
                    .join(raw_terms.withColumn("_t", F.lit(True)), "artist_id", "full_outer"))
    return (both.where(F.col("_s").isNull() | F.col("_t").isNull())
                .select("artist_id",
                        F.when(F.col("_t").isNull(), F.lit("songs_only"))
                         .otherwise(F.lit("terms_only")).alias("side")))


def artist_album_components(songs: DataFrame) -> DataFrame:
    """Groups of artists linked through shared album names.

    Every present artist id is a node; two artists are linked when rows of
    each carry the same non-empty album text. Each artist gets the smallest
    artist id of its group and the group's size.
    """
    nodes = songs.where(present("artist_id")).select("artist_id")
    links = songs.where(present("artist_id") & present("album")).select("artist_id", "album")
    labels = connected_components(nodes, links, "artist_id", "album")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
                  .select("artist_id", F.col("component").alias("component_id"),
                          "component_size"))


def album_artist_counts(songs: DataFrame) -> DataFrame:
    """Per non-empty album name: distinct present artists and tracks.

    Names carried by many artists are compilations or generic titles; these
    are the names that link artists in ``artist_album_components``.
    """
    rows = songs.where(present("album"))
    return rows.groupBy("album").agg(
        F.count_distinct(_present_or_null("artist_id")).alias("n_artists"),
        F.count_distinct(_present_or_null("track_id")).alias("n_tracks"))


def artist_name_variants(raw: DataFrame) -> DataFrame:
    """Artist ids filed under two or more distinct non-empty artist names.

    One row per such id: the number of names and the names in ascending
    binary order (the list holds one id's distinct spellings, usually few).
    """
    names = (raw.where(present("artist_id") & present("artist_name"))
                .select("artist_id", "artist_name").distinct())
    return (names.groupBy("artist_id")
                 .agg(F.count(F.lit(1)).alias("n_names"),
                      F.array_sort(F.collect_list("artist_name")).alias("names"))
                 .where(F.col("n_names") >= 2))


def plain_name(c: str):
    """The name's letters and decimal digits, upper-cased."""
    return F.regexp_replace(F.upper(F.col(c)), r"[^\p{L}\p{Nd}]", "")


def _shortened(names: DataFrame) -> DataFrame:
    """(left, name): a hash of each text that a name leaves after dropping up to two characters.

    Names of five characters allow one edit, those of nine two. A longer name
    may meet one at the limit below it. Plain rows of positions, not nested
    arrays, keep this fast; names are dealt out first, as a few megabytes of them
    make many times as many texts.
    """
    spread = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.char_length("name")
    # ``i`` and ``j`` are the places of the dropped characters, 0 for none.
    dealt = names.where(length > 4).select("name").repartition(spread, "name")
    cuts = dealt.select("name", F.explode(F.sequence(
        F.lit(0), F.when(length > 8, length - 1).otherwise(0))).alias("i"))
    cuts = cuts.select("name", "i", F.explode(F.sequence(
        F.when(F.col("i") > 0, F.col("i") + 1).otherwise(0), length)).alias("j"))
    i, j, name = F.col("i"), F.col("j"), F.col("name")
    left = F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, j - i - 1), F.substr(name, j + 1))
    # A repeated letter gives the same text at each of its places.
    return cuts.select(F.xxhash64(left).alias("left"), "name").repartition(spread, "left").distinct()


def misspelt_artist_names(raw: DataFrame) -> DataFrame:
    """For each artist id the other id with the same or the most similar name.

    Names count by their letters and digits. Two are alike up to two edits, but
    fewer than a quarter of the shorter one's length. Names that far apart have
    a text in common that is left after dropping up to two characters from each,
    so they meet there, and no name is compared with all others.
    """
    # An artist's rows repeat its name, so it is brought into its plain form once.
    names = (raw.where(present("artist_id")).select("artist_id", "artist_name").distinct()
                .select("artist_id", plain_name("artist_name").alias("name"))
                .where(present("name")).distinct())
    names = settled(names, "artist-names")
    # The first two ids of a name are enough: one of them is another artist's.
    order = Window.partitionBy("name").orderBy("artist_id")
    holders = settled(names.withColumn("n", F.row_number().over(order)).where("n <= 2")
                           .groupBy("name").agg(F.array_sort(F.collect_list("artist_id")).alias("ids")),
                      "name-holders")
    left = _shortened(holders)
    # The planner takes these rows for as few as the names, so it must be told not to broadcast them.
    pairs = left.join(left.select("left", F.col("name").alias("other")).hint("merge"), "left").where("name < other")
    distance = F.levenshtein("name", "other", 2)
    pairs = (pairs.select("name", "other").distinct().withColumn("distance", distance)
                  .where((F.col("distance") > 0)
                         & (4 * F.col("distance") < F.least(F.char_length("name"), F.char_length("other")))))
    pairs = pairs.select("distance", F.inline(F.array(
        F.struct("name", "other"), F.struct(F.col("other").alias("name"), F.col("name").alias("other"))))
        ).select("name", "other", "distance")
    alike = (holders.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")).union(pairs)
             .join(holders.withColumnRenamed("name", "other"), "other").select("name", "distance", "ids"))
    # For each name the two closest ids at each distance.
    options = alike.select("name", "distance", F.explode("ids").alias("id")).groupBy("name", "distance").agg(
        F.slice(F.array_sort(F.collect_set("id")), 1, 2).alias("ids"))
    found = names.join(options, "name").select(
        "artist_id", "distance", F.explode("ids").alias("id")).where("id <> artist_id")
    return found.groupBy("artist_id").agg(F.min(F.struct("distance", "id")).alias("best")).select(
        "artist_id", F.col("best.id").alias("other_artist_id"), "best.distance")
