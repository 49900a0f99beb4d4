"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects texts by one measure that SQL functions take from the whole
text. A document is judged until the first rule that rejects it, so the order
of the rules decides the cost but never the outcome. On a small sample, each
rule's running time and share of rejected rows are measured, and the rules are
put in the order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tables import WHITE_SPACE, let, words_of

SYMBOLS = "#*$%&|<>"
# Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 500
PACKED_WORDS = 1 << 17

Rule = Callable[[Column], Column]


def _count(text: Column, characters: str) -> Column:
    """How many characters of the class stand in the text."""
    return (F.size(F.split(text, characters)) - 1).cast("long")


def n_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.char_length(F.array_join(words_of(text), "")).cast("long")


def n_symbols(text: Column) -> Column:
    return _count(text, f"[{SYMBOLS}]")


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that stand in a window of three words found at least twice.

    ``words`` is read many times, so pass it through ``let``.
    The windows' hashes are sorted with their places, so that repeats are
    neighbours. Up to ``PACKED_WORDS`` words, hash and place share one number,
    which sorts faster and leaves the hash 47 bits or more; longer texts keep
    all 64.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def counted(pairs: Column, hash_of, place_of) -> Column:
        def among(p: Column) -> Column:
            twice = F.filter(p, lambda x, k: F.coalesce(hash_of(x) == hash_of(F.get(p, k + 1)), F.lit(False))
                             | F.coalesce(hash_of(x) == hash_of(F.get(p, k - 1)), F.lit(False)))
            return let(F.sort_array(F.transform(twice, place_of)), covered)

        return let(F.sort_array(pairs), among)

    bits = F.ceil(F.log2(F.size(words).cast("double"))).cast("int")

    def packed(hashes: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return counted(
            F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))),
            lambda x: F.call_function("shiftright", x, bits), lambda x: x.bitwiseAND(low))

    def whole(hashes: Column) -> Column:
        return counted(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at"))),
                       lambda x: x["hash"], lambda x: x["at"])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    found = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .when(F.size(h) <= PACKED_WORDS, packed(h)).otherwise(whole(h)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(found)


def too_short_or_repetitive(words: Column, repeated: Column) -> Column:
    return (words < 50) | (100 * repeated > 50 * words)


# The rules besides length and repetition: each rejects where it is true.
RULES: dict[str, Rule] = {
    "symbols": lambda t: 10 * n_symbols(t) > n_words(t),
    "repeated lines": lambda t: let(_lines(t), lambda x: 100 * F.size(F.array_distinct(x))
                                    < 60 * F.size(x)),
    "capitals": lambda t: 2 * _count(t, r"\p{Lu}") > _count(t, r"\p{L}"),
    "long words": lambda t: F.char_length(t) > 20 * (n_words(t) + 1),
}
ALL_RULES: dict[str, Rule] = {
    "too few words": lambda t: n_words(t) < 50,
    "repeated words": lambda t: let(words_of(t), lambda w: 100 * repeated_words(w)
                                    > 50 * F.size(w)),
    **RULES,
}


def ordered_rules(docs: DataFrame, rules: dict[str, Rule], text_col: str) -> list[Rule]:
    """The rules by rejections per second on the first ``SAMPLE_ROWS`` rows.

    Taking the rows stops at the first partitions that hold enough of them.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    taken = [(r[0],) for r in docs.select(text).take(SAMPLE_ROWS)]
    sample = docs.sparkSession.createDataFrame(taken, "text string").coalesce(1)
    worth = {}
    for name, rule in rules.items():
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = sample.where(rule(F.col("text"))).count()
        worth[name] = (rejected + 1) / (time.perf_counter() - began)
    return [rules[name] for name in sorted(rules, key=worth.get, reverse=True)]


def passes(text: Column, rules: list[Rule]) -> Column:
    """Whether no rule rejects the text; later rules only see what earlier ones keep."""
    text = F.coalesce(text, F.lit(""))
    return ~reduce(lambda a, b: a | b, (rule(text) for rule in rules), F.lit(False))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass ``ALL_RULES``, unchanged.

    A null or empty text has too few words and goes; rows are judged one by
    one, so equal rows share their fate.
    """
    rules = ordered_rules(docs, ALL_RULES, text_col)
    return docs.where(passes(F.col(f"`{text_col}`"), rules))


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures and verdict of every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 50 words, or over half of
    them repeated) and ``kept`` (false if base_failed, else the cascade of
    ``RULES``), in place of columns with these names. All measures of a null
    text are 0.
    """
    rules = ordered_rules(docs, RULES, text_col)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept"]
    measures = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    named = docs.drop(*(c for c in added if c != text_col))
    measured = named.select("*", measures.alias("_m"), n_symbols(text).alias("n_symbols"),
                            n_dup_lines(text).alias("n_dup_lines"))
    failed = too_short_or_repetitive(F.col("_m.n_words"), F.col("_m.n_repeat_words"))
    return measured.select(*(F.col(f"`{c}`") for c in named.columns), "_m.n_words",
                           "_m.word_chars", "n_symbols", "n_dup_lines", "_m.n_repeat_words",
                           failed.alias("base_failed"),
                           (~failed & passes(text, rules)).alias("kept"))
