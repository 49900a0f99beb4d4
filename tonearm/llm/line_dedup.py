"""Drop lines that stand in many documents, such as menus and notices.

1. Every line gets a key: white space stripped at both ends, A-Z lower-cased,
   and hashed. Keys that are too short never count.
2. The distinct keys of each document are exploded and counted; keys in at
   least ``min_docs`` documents are frequent.
3. Lines are exploded with their positions and looked up among the frequent
   keys, which gives the positions that each text loses.
4. The remaining lines are put together again by position.

Step 1 reads the texts once and writes only hashes. Texts are told apart by
two hashes of their own, not by an id, so documents may share an id or have
none, and the copies of a text are looked up together. Frequent keys and lost
positions are broadcast if small, else joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tables import UPPER, WHITE_SPACE
from tonearm.operators.joins import lookup_join
from tonearm.sinks.tables import settled

_TEXT = ["_text_a", "_text_b"]


def without_frequent_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10,
                           min_chars: int = 1, lines_col: str = "n_lines",
                           dropped_col: str = "n_dropped") -> DataFrame:
    """``docs`` with the frequent lines cut from ``text_col``.

    Each row counts as a document. A line is frequent when its key has at
    least ``min_chars`` characters and stands in at least ``min_docs``
    documents; all lines with that key go, from every document. A null text
    stays null and, like an empty one, counts as one empty line. ``lines_col``
    (lines before the cut) and ``dropped_col`` are added, in place of columns
    with these names if there are any.
    """
    text = F.col(f"`{text_col}`")
    ids = [F.xxhash64(text).alias(_TEXT[0]), F.xxhash64(F.lit(1), text).alias(_TEXT[1])]
    lower = F.translate(text, UPPER, UPPER.lower())

    def key(line):
        bare = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.char_length(bare) >= min_chars, F.xxhash64(bare))

    hashed = settled(docs.where(text.isNotNull())
                         .select(*ids, F.transform(F.split(lower, "\n"), key).alias("keys")),
                     "line-keys")
    frequent = (hashed.select(F.explode(F.array_distinct("keys")).alias("key"))
                      .where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("docs"))
                      .where(F.col("docs") >= min_docs).select("key"))
    lines = hashed.select(*_TEXT, F.posexplode("keys").alias("line", "key"))
    lost = (lookup_join(lines, frequent, "key").groupBy(*_TEXT)
            .agg(F.collect_set("line").alias("_lost")))

    named = docs.drop(lines_col, dropped_col)
    joined = lookup_join(named.select("*", *ids), lost, _TEXT, "left")
    all_lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_lost"))
    kept = F.when(F.col("_lost").isNull(), text).otherwise(F.when(
        F.size("_lost") < F.size(all_lines),
        F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")).otherwise(""))
    n_lines = F.when(text.isNull(), 1).otherwise(F.size(all_lines)).cast("long")
    n_dropped = F.coalesce(F.size("_lost"), F.lit(0)).cast("long")
    return joined.select(*(kept.alias(c) if c == text_col else F.col(f"`{c}`")
                           for c in named.columns),
                         n_lines.alias(lines_col),
                         F.when(F.col("_lost").isNull(), 0).otherwise(n_dropped).cast("long")
                          .alias(dropped_col))
