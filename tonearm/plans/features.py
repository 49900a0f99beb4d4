"""Who features whom: artists ranked over the guests named in track titles.

A title such as ``Night Drive (feat. Ana Reyes)`` is a vote of the track's
artist for its guest. A vote counts for more when it comes from an artist that
is ranked highly itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.sinks.tables import settled

# Share of an artist's score that it passes on to the artists it features.
DAMPING = 0.85
# Scores are this close to the exact solution, relative to each score.
TOLERANCE = 0.0005


def _plain(name: Column) -> Column:
    return F.trim(F.upper(name))


def featured_name(title: Column) -> Column:
    """The upper-cased name between the title's first ``(feat. `` and the next ``)``, else null."""
    found = F.regexp_extract(F.upper(title), r"(?s)^.*?\(FEAT\. ([^)]*)\)", 1)
    return F.nullif(F.trim(found), F.lit(""))


def featured_tracks(tracks: DataFrame) -> DataFrame:
    """(artist_id, guest_id, n): how many of an artist's tracks feature another known artist.

    Of artists with the same name, the smallest id is meant.
    """
    names = (tracks.select(_plain(F.col("artist_name")).alias("name"), "artist_id").where(present("name"))
                   .groupBy("name").agg(F.min("artist_id").alias("guest_id")))
    # Counted per name first, so a name on many tracks is looked up once per artist.
    named = (tracks.select("artist_id", featured_name(F.col("title")).alias("name")).where("name IS NOT NULL")
                   .groupBy("artist_id", "name").agg(F.count("*").alias("n")))
    return (named.join(names, "name").where("artist_id <> guest_id")
                 .groupBy("artist_id", "guest_id").agg(F.sum("n").alias("n")))


def featured_artist_rank(tracks: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every artist's score and the number of tracks that feature it.

    ``tracks`` holds one row per track. An artist passes 85% of its score on to
    the artists that it features, in proportion to its tracks; what artists
    without guests pass on goes to all alike. Scores add up to 1.

    Up to a common factor, an artist's score is 1 plus what it gets from others.
    So it is summed up round by round, following votes one step further each
    time. Only artists that are featured somewhere take part in the rounds.
    """
    tracks = tracks.where(present("artist_id")).select("artist_id", "artist_name", "title")
    artists = settled(tracks.select("artist_id").distinct(), "ranked-artists")
    votes = settled(featured_tracks(tracks), "featured-tracks")
    cast = votes.groupBy("artist_id").agg(F.sum("n").alias("cast"))
    shares = settled(votes.join(cast, "artist_id").select(
        "artist_id", "guest_id", (DAMPING * F.col("n") / F.col("cast")).alias("share")), "vote-shares")
    # Everyone starts with 1; ``gain`` is what the last round added.
    guests = settled(shares.groupBy(F.col("guest_id").alias("artist_id")).agg(F.sum("share").alias("gain"))
                           .withColumn("score", 1 + F.col("gain")), "scores")
    while True:
        passed = (shares.join(guests.where("gain > 0").select("artist_id", "gain"), "artist_id")
                        .groupBy(F.col("guest_id").alias("artist_id"))
                        .agg(F.sum(F.col("share") * F.col("gain")).alias("next")))
        gain = F.coalesce("next", F.lit(0.0))
        guests = settled(guests.join(passed, "artist_id", "left").select(
            "artist_id", gain.alias("gain"), (F.col("score") + gain).alias("score"),
            F.when(F.col("gain") > 0, gain / F.col("gain")).alias("growth")), "scores")
        # If no gain grows by more than a factor c in a round, those still to
        # come add at most c / (1 - c) times the present ones.
        growth, gained = guests.agg(F.max("growth"), F.max(F.col("gain") / F.col("score"))).first()
        if not gained or growth < 1 and gained * growth / (1 - growth) <= tolerance:
            break
    total = artists.count() + guests.agg(F.coalesce(F.sum(F.col("score") - 1), F.lit(0.0))).first()[0]
    featured = votes.groupBy(F.col("guest_id").alias("artist_id")).agg(F.sum("n").alias("n_tracks"))
    return (artists.join(guests.join(featured, "artist_id"), "artist_id", "left").select(
        "artist_id", F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks"),
        (F.coalesce("score", F.lit(1.0)) / F.lit(total)).alias("score")))
