"""Find licence notices in documents.

Set phrases are searched in the words of the whole text. Whole notices, which
vary in a word or two, are found by an exact set-similarity join of overlapping
blocks of the texts with templates: a template matches where a stretch of words,
at most ``SLACK`` longer than the template, holds at least ``THRESHOLD`` of its
distinct words, those in ``TELLING`` among them. Line feeds part words only, as
notices are often wrapped.

The join orders all template words by the number of blocks that hold them,
rarest first. A matching block must share one of the template's first words in
that order (prefix filter), must have enough template words at all (length
filter), and enough of them must follow the first shared one in both (positional
filter). What is left is compared in full. Blocks only carry the template words
that they hold, so the table that is joined stays small beside the texts.

A text has every licence whose template matches, unless another template
explains the same words of the text better.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tables import small_table
from tonearm.sinks.tables import settled

# Phrases whose words must follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# SPDX names and titles that name a licence exactly, with their labels.
TAGS = {
    "mit license": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2.0",
    "spdx license identifier bsd 2 clause": "bsd",
    "spdx license identifier bsd 3 clause": "bsd",
    "spdx license identifier gpl 2 0": "gpl-2",
    "spdx license identifier gpl 3 0": "gpl-3",
    "spdx license identifier agpl 3 0": "agpl-3",
    "spdx license identifier lgpl 2 1": "lgpl",
    "spdx license identifier lgpl 3 0": "lgpl",
    "spdx license identifier mpl 2 0": "mpl-2.0",
    "spdx license identifier unlicense": "unlicense",
}

# Notices as authors write them, and the telling sentences of the licences' own
# file headers, with their labels. Each variant has its own template, and the
# one that explains the most words of a text wins.
TEMPLATES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "licensed under a creative commons attribution noncommercial sharealike 4 0 international license":
        "cc-by-nc-sa",
    "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license":
        "cc-by-nc-nd",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu affero general public license as published by the free software foundation either version 3":
        "agpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license as published by the free software foundation either version 3":
        "lgpl",
    "gnu lesser general public license as published by the free software foundation either version 2 1":
        "lgpl",
    "this work is licensed under the gnu lesser general public license version 3": "lgpl",
    "this work is licensed under the gnu lesser general public license version 2 1": "lgpl",
    "redistribution and use in source and binary forms are permitted": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
THRESHOLD = 0.85
# Other words that may stand between those of a notice, such as a second licence.
SLACK = 8
# Template words that tell a licence from its variants and can't be left out.
TELLING = frozenset(
    "mit apache mozilla lesser affero attribution noncommercial sharealike noderivatives nc sa 2 3".split())
# Some of them mean other things elsewhere ("mit" and "sa" are German and French
# words) and only count right after one of these, or "mit" right before "license".
_VERSION = frozenset("version v license apache or and".split())
AFTER = {"mit": frozenset("the under or and apache".split()), "nc": frozenset(["cc", "by", "sa"]),
         "sa": frozenset(["cc", "by", "nc"]), "2": _VERSION, "3": _VERSION}
# A telling word belongs to the licence that was named last before it.
NAMES = frozenset("mit apache mozilla gnu cc creative".split())

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Bytes of words as they are, A-Z lower-cased, others a space.
_WORD_BYTES = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def blocks_of(words: list[bytes], numbers: dict[bytes, int], width: int,
              least: int) -> list[list[int]]:
    """The template words of overlapping blocks, each ``3 * width`` words long.

    A block is left out unless at least ``least`` template words stand in its
    second and last third, where the matches that start in the second third lie.
    Each word is given as its place in the block * the number of template words
    + its own number.
    """
    thirds: dict[int, list[tuple[int, int]]] = {}
    for at, word in enumerate(words):
        if word in numbers:
            thirds.setdefault(at // width, []).append((at, numbers[word]))
    masks = {k: reduce(or_, (1 << number for _, number in third)) for k, third in thirds.items()}
    return [[(at - (k - 1) * width) * len(numbers) + number
             for third in (k - 1, k, k + 1) for at, number in thirds.get(third, ())]
            for k, mask in masks.items() if (mask | masks.get(k + 1, 0)).bit_count() >= least]


def scan_text(text: str | None, phrases: list[bytes], tags: list[bytes], numbers: dict[bytes, int],
              width: int, least: int) -> tuple:
    """Words, phrase places and template words of one text.

    Returns (number of words, number of phrase places, first and last word at
    which one starts, numbers of the phrases and of the tags found, blocks of
    template words).
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    starts, found = [], []
    joined = b" " + b" ".join(words) + b" "
    for number, phrase in enumerate(phrases):
        at = joined.find(phrase)
        if at >= 0:
            found.append(number)
        word, counted = 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            starts.append(word)
            at = joined.find(phrase, at + 1)
    named = [number for number, tag in enumerate(tags) if tag in joined]
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), found, named,
            blocks_of(words, numbers, width, least))


def _scan(phrases: list[str], tags: list[str], known: list[str], width: int, least: int):
    padded, named = ([b" " + p.encode() + b" " for p in some] for some in (phrases, tags))
    numbers = {w.encode(): i for i, w in enumerate(known)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(t.as_py(), padded, named, numbers, width, least) for t in batch.column(1)]
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())] * 2 + [pa.list_(pa.list_(pa.int32()))]
            if rows:
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *made],
                    names=["id", "n_words", "n_base", "first_word", "last_word", "phrases", "tags",
                           "blocks"])

    return run


def notices_in(words: list[tuple[int, str]], templates: dict[str, str], threshold: float,
               width: int) -> list[tuple[str, float]]:
    """(label, share) of the notices that start in the second third of a block.

    ``words`` are the block's template words with their places, in order.
    """
    at_place = dict(words)
    words = [(at, word) for at, word in words
             if word not in AFTER or at_place.get(at - 1) in AFTER[word]
             or word == "mit" and at_place.get(at + 1) == "license"]
    found = []
    for text, label in templates.items():
        wanted = set(text.split())
        length = len(text.split()) + SLACK
        for first, (start, word) in enumerate(words):
            if word not in wanted:
                continue
            held: dict[str, int] = {}
            name = None
            for at, word in words[first:]:
                if at >= start + length:
                    break
                name = word if word in NAMES else name
                if word in wanted and (word not in TELLING or name is None or name in wanted):
                    held.setdefault(word, at)
            if len(held) >= _needed(wanted, threshold) and wanted & TELLING <= held.keys():
                found.append((set(held.values()), len(held) / len(wanted), label))
    return [(label, share) for places, share, label in found
            if width <= min(places) < 2 * width and not any(
                places < others or places == others and share < more for others, more, _ in found)]


def _needed(words: set[str], threshold: float) -> int:
    return math.ceil(threshold * len(words) - 1e-9)


def _notices(known: list[str], templates: dict[str, str], threshold: float, width: int):
    """Batches of (row, hits, template numbers) to (row, label, share)."""
    texts = list(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, hits, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                words = [(hit // len(known), known[hit % len(known)]) for hit in hits]
                some = {texts[i]: templates[texts[i]] for i in chosen}
                rows += [(row, *notice) for notice in set(notices_in(words, some, threshold, width))]
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), pa.string(), pa.float64()])],
                names=["row", "label", "share"])

    return run


def matching_templates(blocks: DataFrame, known: list[str], templates: dict[str, str],
                       threshold: float, width: int) -> DataFrame:
    """(row, label, share) of every notice in the blocks.

    ``blocks`` has ``row``, ``block`` and ``hits``, the block's template words as
    ``blocks_of`` gives them; ``known`` are the template words by number.
    """
    spark = blocks.sparkSession
    numbers = F.array_distinct(F.transform("hits", lambda x: x % len(known)))
    # One count for each template word: as many rows as the templates have words.
    counts = {known[r["word"]]: r["count"] for r in blocks.select(F.explode(numbers).alias("word"))
              .groupBy("word").count().collect()}
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    ranks = F.from_json(F.lit(str([rank[w] for w in known])), "array<int>")
    ordered = blocks.select("row", "block", "hits", F.array_sort(
        F.transform(numbers, lambda n: F.get(ranks, n))).alias("held"))
    prefixes = []
    for number, text in enumerate(templates):
        words = sorted(rank[w] for w in set(text.split()))
        need = _needed(set(text.split()), threshold)
        for place, word in enumerate(words[:len(words) - need + 1]):
            prefixes.append({"word": word, "place": place, "need": need, "words": words,
                             "template": number})
    table = small_table(spark, prefixes, "word int, place int, need int, words array<int>, template int")
    posed = ordered.select("row", "block", "hits", "held", F.posexplode("held").alias("at", "word"))
    size = F.size("held")
    pairs = posed.join(F.broadcast(table), "word").where(  # the templates' size is fixed
        (size >= F.col("need")) & (F.least(size - F.col("at"), F.size("words") - F.col("place"))
                                   >= F.col("need")))
    alike = pairs.where(F.size(F.array_intersect("held", "words")) >= F.col("need"))
    chosen = alike.groupBy("row", "block").agg(  # a block's words and some of the templates
        F.first("hits").alias("hits"), F.collect_set("template").alias("templates"))
    return chosen.select("row", "hits", "templates").mapInArrow(
        _notices(known, templates, threshold, width), "row long, label string, share double")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = THRESHOLD, tags: dict[str, str] = TAGS) -> DataFrame:
    """One row per document with the licence notices in its text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of
    places where a phrase stands and the words at which the first and last one
    start (null if none); ``base_labels`` of the phrases and ``labels`` of
    phrases, tags and templates, both sorted and comma-joined; ``score``, 1 where
    a phrase or tag was found, else the best share of a template, else 0. A null text
    counts as an empty one. Rows may share an id or have none.
    """
    least = min(_needed(set(t.split()), threshold) for t in templates)
    width = max(len(t.split()) for t in templates) + SLACK
    known = sorted({w for t in templates for w in t.split()}.union(NAMES, *AFTER.values()))
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    scanned = scanned.mapInArrow(
        _scan(list(phrases), list(tags), known, width, least),
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "phrases array<int>, tags array<int>, blocks array<array<int>>")
    scanned = settled(scanned.withColumn("row", F.monotonically_increasing_id()), "license-scan")
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "hits"))
    found = matching_templates(blocks, known, templates, threshold, width).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    none = F.array().cast("array<string>")

    def named(column: str, known: dict[str, str]):
        labels = F.concat(none, F.array(*map(F.lit, known.values())))
        return F.transform(column, lambda i: F.get(labels, i))

    base, tagged = named("phrases", phrases), named("tags", tags)
    both = F.array_union(F.array_union(base, tagged), F.coalesce("more", none))
    return scanned.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when((F.col("n_base") > 0) | (F.size("tags") > 0), 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
