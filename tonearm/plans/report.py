"""The whole batch run and its summary table.

``run_catalogue_report`` loads both inputs once, computes the thirteen
catalogue results, writes each into its own result folder, and writes one
summary table with a row per (query, position). The typed song columns the
queries use, the tag pairs and the shared artist hotness pairs are persisted
for the run and released at the end; one failing query stops the run with
its error.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import STOP_WORDS
from tonearm.functions.values import present
from tonearm.plans import catalogue as q
from tonearm.sinks.results import (
    COUNT_RESULTS, RANKING_RESULTS, RESULT_FOLDERS, result_lines, write_result,
)
from tonearm.sinks.tables import write_table
from tonearm.sources.delimited import NoUsableTagRows
from tonearm.sources.typed import typed_songs

# Song columns the thirteen results read.
RUN_COLUMNS = (
    "track_id", "artist_id", "album", "title", "key", "duration", "loudness",
    "tempo", "key_confidence", "artist_familiarity", "artist_hotness", "song_hotness",
)

SUMMARY_SCHEMA = "query string, position int, item string, value double"


def catalogue_results(songs: DataFrame, terms: DataFrame, k: int = q.DEFAULT_K,
                      bound: float = q.CONFIDENCE_BOUND, stop_words=STOP_WORDS,
                      hotness_pairs: DataFrame | None = None) -> dict[str, DataFrame]:
    """The thirteen results, by query name, in run order (all lazy)."""
    pairs = hotness_pairs if hotness_pairs is not None else q.artist_hotness_pairs(songs)
    return {
        "distinct_songs": q.distinct_songs(songs),
        "distinct_artists": q.distinct_artists(songs),
        "distinct_albums": q.distinct_albums(songs),
        "loudest_songs": q.loudest_songs(songs, k),
        "longest_songs": q.longest_songs(songs, k),
        "fastest_songs": q.fastest_songs(songs, k),
        "familiar_artists": q.familiar_artists(songs, k),
        "hottest_songs": q.hottest_songs(songs, k),
        "hottest_artists": q.hottest_artists(k=k, hotness_pairs=pairs),
        "popular_keys": q.popular_keys(songs, k, bound),
        "prolific_artists": q.prolific_artists(songs, k),
        "hottest_genres": q.hottest_genres(None, terms, k, hotness_pairs=pairs),
        "common_title_words": q.common_title_words(songs, k, stop_words),
    }


def summary_rows(query: str, result: DataFrame) -> DataFrame:
    """One result as (query, position, item, value) rows."""
    if query in COUNT_RESULTS:
        return result.select(F.lit(query).alias("query"), F.lit(0).alias("position"),
                             F.lit(None).cast("string").alias("item"),
                             F.col(COUNT_RESULTS[query]).cast("double").alias("value"))
    item, value = RANKING_RESULTS[query]
    return result.select(F.lit(query).alias("query"), F.col("position").cast("int"),
                         F.col(item).cast("string").alias("item"),
                         F.col(value).cast("double").alias("value"))


def summary_table(results: dict[str, DataFrame]) -> DataFrame:
    """All results in one long table."""
    return reduce(DataFrame.unionByName, [summary_rows(n, r) for n, r in results.items()])


def text_export(results: dict[str, DataFrame]) -> DataFrame:
    """(folder, line_no, text) of every result folder's lines."""
    return reduce(DataFrame.unionByName, [
        result_lines(n, r).select(F.lit(RESULT_FOLDERS[n]).alias("folder"), "line_no", "text")
        for n, r in results.items()])


def check_terms_usable(terms: DataFrame) -> None:
    """Fail when the tag input has rows but none with an artist id and term
    (the usual sign of reading it with the wrong delimiter)."""
    if terms.limit(1).count() == 0:
        return
    if terms.where(present("artist_id") & present("term")).limit(1).count() == 0:
        raise NoUsableTagRows("the tag input has rows but none with an artist id and a term")


def run_catalogue_report(songs_raw: DataFrame, terms: DataFrame, out_dir: str,
                         k: int = q.DEFAULT_K, bound: float = q.CONFIDENCE_BOUND,
                         stop_words=STOP_WORDS, mode: str = "errorifexists",
                         parallel_jobs: int = 4) -> DataFrame:
    """Compute and write the thirteen results and the summary table.

    Result folders go to ``out_dir/<folder>`` and the summary table to
    ``out_dir/summary``; existing folders are not replaced unless
    ``mode="overwrite"``. Up to ``parallel_jobs`` results are computed and
    written at once (Spark runs jobs from several threads side by side); the
    first failure stops the run and is raised. Returns the summary table as
    written.
    """
    terms = terms.select("artist_id", "term").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_terms_usable(terms)
    except NoUsableTagRows:
        terms.unpersist()
        raise
    songs = typed_songs(songs_raw).select(*RUN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = q.artist_hotness_pairs(songs).persist(StorageLevel.MEMORY_AND_DISK)
    # Fill the caches once, before jobs that run side by side read them.
    pairs.count()
    results = catalogue_results(songs, terms, k, bound, stop_words, pairs)
    kept = {name: result.persist(StorageLevel.MEMORY_AND_DISK)
            for name, result in results.items()}

    def write_one(name: str) -> str:
        return write_result(name, kept[name], out_dir, mode)

    try:
        pool = ThreadPoolExecutor(max_workers=max(parallel_jobs, 1))
        try:
            futures = [pool.submit(write_one, name) for name in kept]
            for future in futures:
                future.result()
        finally:
            # On a failure, results not yet started are cancelled.
            pool.shutdown(wait=True, cancel_futures=True)
        summary_path = write_table(summary_table(kept).coalesce(1),
                                   f"{out_dir.rstrip('/')}/summary", mode)
    finally:
        for df in kept.values():
            df.unpersist()
        pairs.unpersist()
        songs.unpersist()
        terms.unpersist()
    return songs_raw.sparkSession.read.parquet(summary_path)


def delivery_impact(songs_raw: DataFrame, terms: DataFrame, new_songs: DataFrame, new_terms: DataFrame,
                    out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """What a delivery would change in the thirteen results, to be read before it is published.

    The results without and with the delivery are written under ``out_dir/before``
    and ``out_dir/after``, and their comparison, one row per (query, position) of
    either, to ``out_dir/impact``, which is returned.
    """
    out_dir = out_dir.rstrip("/")
    check_terms_usable(new_terms)
    columns = [c for c in RUN_COLUMNS if c in new_songs.columns]
    songs, terms = songs_raw.select(*columns), terms.select("artist_id", "term")
    before = run_catalogue_report(songs, terms, f"{out_dir}/before", mode=mode)
    after = run_catalogue_report(songs.unionByName(new_songs.select(*columns)),
                                 terms.unionByName(new_terms.select("artist_id", "term")),
                                 f"{out_dir}/after", mode=mode)
    place = ["query", "position"]
    old = before.select(*place, F.col("item").alias("old_item"), F.col("value").alias("old_value"))
    new = after.select(*place, F.col("item").alias("new_item"), F.col("value").alias("new_value"))
    impact = old.join(new, place, "full").select(*place, "old_item", "new_item", "old_value", "new_value")
    return songs_raw.sparkSession.read.parquet(write_table(impact.coalesce(1), f"{out_dir}/impact", mode))
