"""Genre-term statistics: which artists hold a term, and what their tracks
and titles look like.

A term is a non-empty tag text held by a present artist id, untrimmed and
case kept, so ``rock`` and ``Rock`` are two terms. Repeated tag rows count
once here (unlike the genre hotness mean, which weights by tag rows).

The joins from terms to songs are the expensive part at scale: an artist
can hold many terms and a compilation artist can own a large share of all
tracks. Each query therefore reduces the song side to a bounded amount per
artist *before* joining to terms (a per-artist count, top-k or word count),
so the hot artist contributes a few rows per term instead of all its tracks.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.text import STOP_WORDS
from tonearm.functions.values import present, utc_day
from tonearm.operators.aggregates import distinct_pairs
from tonearm.operators.ranking import top_k_per_group
from tonearm.plans.catalogue import title_word_rows
from tonearm.sinks.tables import settled
from tonearm.sources.typed import term_pairs


def term_holders(terms: DataFrame) -> DataFrame:
    """Distinct (artist_id, term) pairs of usable tag rows."""
    return distinct_pairs(term_pairs(terms), "artist_id", "term")


def genre_artist_counts(terms: DataFrame) -> DataFrame:
    """Distinct present artists per term."""
    return term_holders(terms).groupBy("term").agg(F.count(F.lit(1)).alias("n_artists"))


def genre_track_counts(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct tracks carried by artists holding each term.

    A track filed under one artist adds one to each of that artist's terms,
    so those tracks are counted per artist first and only the counts are
    joined to terms. Only tracks filed under several artist ids (rare) are
    joined row by row and de-duplicated per term.
    """
    pairs = (songs.where(present("artist_id") & present("track_id"))
                  .select("artist_id", "track_id").distinct()
                  .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("track_id"))))
    single = (pairs.where(F.col("_n") == 1).groupBy("artist_id")
                   .agg(F.count(F.lit(1)).alias("_c")))
    multi = pairs.where(F.col("_n") > 1).select("artist_id", "track_id")
    holders = term_holders(terms)
    from_single = (holders.join(single, "artist_id")
                          .groupBy("term").agg(F.sum("_c").alias("_c1")))
    from_multi = (holders.join(multi, "artist_id").select("term", "track_id").distinct()
                         .groupBy("term").agg(F.count(F.lit(1)).alias("_c2")))
    both = from_single.join(from_multi, "term", "full_outer")
    return both.select("term", (F.coalesce("_c1", F.lit(0))
                                + F.coalesce("_c2", F.lit(0))).cast("bigint").alias("n_tracks"))


def hottest_songs_per_genre(songs: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
    """Each term's k hottest distinct (track, hotness) pairs over its artists.

    A pair in a term's top k is also in the top k of the artist it comes
    from, so each artist's top k is computed first and only those rows are
    joined to the artist's terms.
    """
    triples = (songs.where(present("artist_id") & present("track_id")
                           & F.col("song_hotness").isNotNull())
                    .select("artist_id", "track_id", "song_hotness").distinct())
    per_artist = top_k_per_group(triples, "artist_id", "song_hotness", "track_id", k)
    candidates = (term_holders(terms).join(per_artist.drop("position"), "artist_id")
                                     .select("term", "track_id", "song_hotness").distinct())
    return top_k_per_group(candidates, "term", "song_hotness", "track_id", k)


def title_words_per_genre(songs: DataFrame, terms: DataFrame, k: int = 3,
                          stop_words=STOP_WORDS) -> DataFrame:
    """Each term's k most frequent title words over its artists' song rows.

    Word occurrences are counted per (artist, word) first; the term join
    then carries one row per distinct word of each artist.
    """
    per_artist = (title_word_rows(songs.where(F.col("artist_id").isNotNull()),
                                  stop_words, keep=("artist_id",))
                  .groupBy("artist_id", "word").agg(F.count(F.lit(1)).alias("_c")))
    per_term = (term_holders(terms).join(per_artist, "artist_id")
                                   .groupBy("term", "word")
                                   .agg(F.sum("_c").alias("n_occurrences")))
    return top_k_per_group(per_term, "term", "n_occurrences", "word", k)


def term_variant_report(terms: DataFrame) -> DataFrame:
    """Tags spelled several ways that differ only by case or outer white space.

    Case is mapped one character at a time: whole strings would map a final
    sigma differently, and a dotted capital I to two characters.
    """
    bare = F.regexp_replace("term", r"(?U)^\s+|\s+$", "")
    letters = F.split(F.replace(bare, F.lit("\u0130"), F.lit("i")), "")
    canonical = F.array_join(F.transform(letters, F.lower), "")
    return (terms.where(F.col("term").isNotNull())
                 .select(canonical.alias("canonical"), "term")
                 .where(F.col("canonical") != "")
                 .groupBy("canonical")
                 .agg(F.count_distinct("term").alias("n_spellings"),
                      F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_spellings") >= 2))


def term_cooccurrence(terms: DataFrame) -> DataFrame:
    """Pairs of terms held together by artists, with the number of artists.

    The output is one row per co-occurring pair, so the work is the number
    of term pairs within each artist's tag set; each (artist, term) pair is
    de-duplicated before the self-join.
    """
    holders = term_holders(terms)
    a = holders.select("artist_id", F.col("term").alias("term_a"))
    b = holders.select("artist_id", F.col("term").alias("term_b"))
    return (a.join(b, "artist_id").where(F.col("term_a") < F.col("term_b"))
             .groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_artists")))


def artist_term_lists(terms: DataFrame) -> DataFrame:
    """Each artist's distinct terms as one sorted list (binary order)."""
    return (term_holders(terms).groupBy("artist_id")
                               .agg(F.array_sort(F.collect_list("term")).alias("terms")))


def frequent_term_sets(terms: DataFrame, least_artists: int = 10, least_percent: float = 1.0) -> DataFrame:
    """Every set of two or more terms that many artists hold together.

    Many means ``least_artists`` and ``least_percent`` of the artists with terms.
    Spark's frequent-pattern trees find the sets, so the work follows the sets
    that are frequent and not the number of terms that one artist holds.
    """
    held = term_pairs(terms).groupBy("artist_id").agg(F.collect_set("term").alias("items"))
    held = settled(held.select("items"), "artist-term-sets")
    n = held.count()
    least = max(least_artists, math.ceil(n * least_percent / 100 - 1e-9))
    if n < least:
        return terms.sparkSession.createDataFrame([], "terms array<string>, n_artists bigint")
    # Half a count below the bound, so that rounding can't lose a set on it.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(held).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
        F.array_sort("items").alias("terms"), F.col("freq").alias("n_artists"))


def genre_hotness_by_month(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each term's mean artist hotness at the end of every month, to see genres rise and fall.

    An artist counts with its newest valid hotness by event time, so a late
    delivery changes the month that it belongs to. Months without any rows are
    given too, from the table's first month to its last.

    Only an artist's changes are joined with its terms, and running sums per term
    turn them into the state at a month's end. Artists that stay as they are for
    months cost nothing.
    """
    month = F.trunc(utc_day("updated_at"), "month")
    last = songs.agg(F.max(month)).first()[0]
    newest = F.max_by(F.col("artist_hotness").cast("double"), F.struct("updated_at", "source_file", "line_no"))
    readings = (songs.where(present("artist_id") & F.col("artist_hotness").isNotNull()
                            & F.col("updated_at").isNotNull())
                     .groupBy("artist_id", month.alias("month")).agg(newest.alias("hotness")))
    before = F.lag("hotness").over(Window.partitionBy("artist_id").orderBy("month"))
    changes = readings.select("artist_id", "month", F.when(before.isNull(), 1).otherwise(0).alias("more"),
                              (F.col("hotness") - F.coalesce(before, F.lit(0.0))).alias("change"))
    changes = changes.where("more = 1 OR change <> 0")
    moved = (changes.join(term_holders(terms), "artist_id").groupBy("term", "month")
                    .agg(F.sum("more").alias("more"), F.sum("change").alias("change")))
    by_month = Window.partitionBy("term").orderBy("month")
    state = moved.select(
        "term", "month", F.sum("more").over(by_month).alias("n_artists"),
        F.sum("change").over(by_month).alias("total"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last)).alias("until"))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    return state.select(months.alias("month"), "term", "n_artists",
                        (F.col("total") / F.col("n_artists")).alias("mean_hotness"))
