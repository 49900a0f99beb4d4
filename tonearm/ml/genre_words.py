"""Predicting an artist's genre terms from the words of its song titles.

For a word w used by c(w) training artists, of whom c(w, t) hold term t,
independence would give P(t) * c(w) holders, P(t) being the share of
training artists holding t. The model keeps only associations where the
excess is significant,

    D(w, t) = c(w, t) - P(t) * c(w)  >  z * sqrt(c(w) * P(t) * (1 - P(t)))

(a one-sided binomial z-test, with at least ``min_support`` holders), and
scores an artist a with distinct title words W(a) as

    score(a, t) = P(t) + sum over w in W(a) of gain(w, t) / |W(a)|
    gain(w, t)  = D(w, t) / (c(w) + alpha)

so with no evidence an artist is scored by term popularity, and each
significant word lifts the terms it is associated with.

The model is a distributed table of significant (word, term, gain) rows;
scoring is a join on the word and a sum per (artist, term). Every gain is
positive, so a term none of the artist's words reaches scores exactly P(t):
adding the k most common terms as candidates makes the top k over all
terms exact without pairing artists with every term.

Artists whose id ends in a digit are held out of training; every artist
with title words gets predictions, and ``evaluate_predictions`` compares the
held-out artists' precision at k with always predicting the k most common
terms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.values import present
from tonearm.operators.joins import lookup_join
from tonearm.operators.ranking import top_k, top_k_per_group
from tonearm.plans.catalogue import title_word_rows
from tonearm.plans.genres import term_holders
from tonearm.sinks.tables import settled

SMOOTHING = 2.0
Z_SCORE = 3.0
# Distinct words of artists that one task scores; each reaches up to some hundred terms.
WORDS_PER_TASK = 200_000
# Gains up to this many bytes in memory are sent to every task, about a million.
MAX_GAIN_BYTES = 128 << 20


def artist_words(typed: DataFrame) -> DataFrame:
    """Distinct (artist_id, word) pairs of present artists' title words."""
    return (title_word_rows(typed.where(present("artist_id")), keep=("artist_id",))
            .distinct())


def held_out(col: str = "artist_id"):
    return F.col(col).rlike("[0-9]$")


def term_shares(holders: DataFrame) -> DataFrame:
    """(term, share): the fraction of labelled artists holding each term."""
    n = holders.select("artist_id").distinct().count()
    return (holders.groupBy("term").agg(F.count(F.lit(1)).alias("_t"))
                   .select("term", (F.col("_t") / F.lit(max(n, 1))).alias("share")))


def most_common_terms(shares: DataFrame, k: int) -> list[str]:
    """The k terms with the largest share (ties by term); k values only."""
    return [r.term for r in top_k(shares, "share", "term", k).select("term").collect()]


def fit_word_gains(words: DataFrame, holders: DataFrame, shares: DataFrame,
                   alpha: float = SMOOTHING, z: float = Z_SCORE) -> DataFrame:
    """(word, term, gain) for the significant word-term associations among
    labelled training artists."""
    labelled = words.join(holders.select("artist_id").distinct(), "artist_id", "left_semi")
    per_word = labelled.groupBy("word").agg(F.count(F.lit(1)).alias("_cw"))
    pairs = (labelled.join(holders, "artist_id").groupBy("word", "term")
                     .agg(F.count(F.lit(1)).alias("_cwt")))
    scored = (pairs.join(per_word, "word").join(shares, "term")
                   .select("word", "term", "_cwt", "_cw",
                           (F.col("_cwt") - F.col("share") * F.col("_cw")).alias("_d"),
                           F.sqrt(F.col("_cw") * F.col("share") * (F.lit(1.0) - F.col("share")))
                           .alias("_sd")))
    significant = scored.where(F.col("_d") > F.lit(z) * F.col("_sd"))
    return significant.select("word", "term",
                              (F.col("_d") / (F.col("_cw") + F.lit(alpha))).alias("gain"))


def predict_terms(words: DataFrame, gains: DataFrame, shares: DataFrame,
                  k: int = 5) -> DataFrame:
    """Each artist's k best-scoring terms: (artist_id, position, term, score).

    An artist's words stay in one task, which looks up their gains, sums them
    per term and ranks the terms. So only the words are shuffled, and not the
    terms that they reach, which are many times more.
    """
    words = settled(words, "artist-words")
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, math.ceil(words.count() / WORDS_PER_TASK))
    # Every artist also has the empty word, which reaches the most common terms.
    common = top_k(shares, "share", "term", k).select(F.lit("").alias("word"), "term", F.lit(0.0).alias("gain"))
    lifts = gains.select("word", "term", "gain").unionByName(common).join(shares, "term")
    counted = (words.repartition(tasks, "artist_id")
                    .withColumn("_w", F.count(F.lit(1)).over(Window.partitionBy("artist_id")))
                    .select("artist_id", "_w", F.explode(F.array("word", F.lit(""))).alias("word")))
    scored = (lookup_join(counted, lifts, "word", max_bytes=MAX_GAIN_BYTES)
              .groupBy("artist_id", "term")
              .agg((F.first("share") + F.sum("gain") / F.first("_w")).alias("score")))
    return top_k_per_group(scored, "artist_id", "score", "term", k)


def genre_predictions(typed: DataFrame, terms: DataFrame, k: int = 5,
                      alpha: float = SMOOTHING, z: float = Z_SCORE) -> DataFrame:
    """Predicted terms of every artist with title words:
    (artist_id, position, term, score, held_out).

    The model learns from the training artists only; ``held_out`` marks the
    artists it never saw, on which its accuracy is measured.
    """
    words = artist_words(typed)
    train_holders = term_holders(terms).where(~held_out())
    shares = term_shares(train_holders)
    gains = fit_word_gains(words.where(~held_out()), train_holders, shares, alpha, z)
    predicted = predict_terms(words, gains, shares, k)
    return predicted.withColumn("held_out", held_out())


def evaluate_predictions(predictions: DataFrame, terms: DataFrame, k: int = 5) -> DataFrame:
    """One row: held-out precision at k of the model and of predicting the k
    most common training terms, over held-out artists with terms."""
    predictions = predictions.where(held_out())
    holders = term_holders(terms)
    truth = holders.where(held_out())
    common = most_common_terms(term_shares(holders.where(~held_out())), k)
    artists = predictions.select("artist_id").distinct().join(
        truth.select("artist_id").distinct(), "artist_id")
    scored = (artists.join(truth, "artist_id")
                     .join(predictions.select("artist_id", "term", F.lit(True).alias("_p")),
                           ["artist_id", "term"], "left"))
    return scored.agg(
        F.count_distinct("artist_id").alias("n_artists"),
        (F.count_if(F.col("_p").isNotNull()) / (F.count_distinct("artist_id") * k))
        .alias("precision"),
        (F.count_if(F.col("term").isin(common)) / (F.count_distinct("artist_id") * k))
        .alias("baseline_precision"))
