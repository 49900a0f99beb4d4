"""Title text as the word statistics see it.

Rows that are copies of one delivered line share (source_file, line_no);
per-line outputs keep one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import STOP_WORDS, normalize_title, title_tokens
from tonearm.functions.values import known_year
from tonearm.operators.ranking import top_k_per_group
from tonearm.plans.catalogue import title_word_rows


def _one_per_line(songs: DataFrame) -> DataFrame:
    return (songs.where(F.col("title").isNotNull())
                 .select("source_file", "line_no", "track_id", "title")
                 .dropDuplicates(["source_file", "line_no"]))


def normalized_titles(songs: DataFrame) -> DataFrame:
    """Each delivered line's title reduced to upper-case letters and whitespace."""
    return _one_per_line(songs).select("source_file", "line_no", "track_id",
                                       normalize_title("title").alias("normalized"))


def title_token_rows(songs: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """One row per title word occurrence with its 1-based position.

    Positions count every non-empty token; stop words then give no row.
    """
    stops = list(stop_words)
    exploded = _one_per_line(songs).select(
        "source_file", "line_no", F.posexplode(title_tokens("title")).alias("_p", "word"))
    return (exploded.where(~F.col("word").isin(stops))
                    .select("source_file", "line_no",
                            (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def title_words_by_decade(songs: DataFrame, k: int = 5, stop_words=STOP_WORDS) -> DataFrame:
    """Each release decade's k most frequent title words."""
    dated = songs.withColumn("decade", (F.floor(known_year("year") / 10) * 10).cast("int"))
    counts = (title_word_rows(dated.where(F.col("decade").isNotNull()), stop_words,
                              keep=("decade",))
              .groupBy("decade", "word").agg(F.count(F.lit(1)).alias("n_occurrences")))
    return top_k_per_group(counts, "decade", "n_occurrences", "word", k)
