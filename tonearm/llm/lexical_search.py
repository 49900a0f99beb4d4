"""Ranked search for documents that share rare terms with a text.

The terms of all items are dealt to owners, the rarest terms first. Each owner
holds its terms' postings: which documents have them, and how often. A bundle of
items visits one owner after the other, carrying the scores that documents have
gathered so far, and each owner adds what its terms contribute. Scores are whole
numbers, so the order of adding doesn't matter.

Documents are cut into slices, and each slice has a bundle of its own, so no
task holds more than ``SLICE_DOCS`` documents' scores for ``BUNDLE_ITEMS`` items.
A document leaves a bundle as soon as it can't be among the best of its slice
any more: when ``k`` others have more already than it could reach with the terms
still to come. That is exact and keeps the bundles small.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.tables import numbered
from tonearm.sinks.tables import settled

OWNERS = 4
SLICE_DOCS = 16384
BUNDLE_ITEMS = 256
# The items' terms are held by every task, up to about this many bytes of text
# at once; more items are searched in further passes over the documents.
PASS_BYTES = 16 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Bytes of terms as they are, A-Z lower-cased, others a space.
_TERM_BYTES = bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

_BUNDLE = "slice int, bundle int, item int, doc long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def contributions(weights: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What terms add to scores; ``length`` is 100 for a document of mean length."""
    return weights * (1_000_000_000 * tf // (1000 * tf + 20 * length))


def _count_terms(numbers: dict[bytes, int]):
    """Batches of (id, text) to (id, n, terms, counts), the last two for known terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = Counter(terms_of(text.as_py()))
                sizes.append(found.total())
                known = found.keys() & numbers.keys()
                terms.append([numbers[t] for t in known])
                counts.append([found[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["id", "n", "terms", "counts"])

    return run


def _visit_owner(holders: dict[int, dict[int, np.ndarray]], weights: np.ndarray, n_docs: int,
                 n_terms: int, still: np.ndarray, k: int):
    """One slice's bundle and one owner's postings to the bundle's new scores.

    ``holders`` gives, for each bundle and term, the places in the bundle of the
    items that have the term; ``still`` what later owners can add to an item's
    scores at most.
    """

    def run(key, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        slice_number, number = key[0].as_py(), key[1].as_py()
        carried = bundle["doc"].to_numpy()
        lists = postings["terms"].combine_chunks()
        per_doc = np.diff(lists.offsets.to_numpy())
        terms, tf = lists.flatten().to_numpy(), postings["counts"].combine_chunks().flatten().to_numpy()
        length = np.array([50 + 50 * n * n_docs // n_terms for n in postings["n"].to_pylist()], np.int64)
        docs = np.unique(np.concatenate([carried, postings["doc"].to_numpy()]))
        scores = np.zeros((BUNDLE_ITEMS, len(docs)), np.int64)
        scores[bundle["item"].to_numpy() % BUNDLE_ITEMS, np.searchsorted(docs, carried)] = \
            bundle["score"].to_numpy()
        at = np.repeat(np.searchsorted(docs, postings["doc"].to_numpy()), per_doc)
        added = contributions(weights[terms], tf, np.repeat(length, per_doc))
        order = np.argsort(terms, kind="stable")
        terms, at, added = terms[order], at[order], added[order]
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(terms))):
            items = holders[number].get(int(terms[start]))
            if items is not None:
                scores[items[:, None], at[start:end]] += added[start:end]
        first = number * BUNDLE_ITEMS
        rows, columns = [], []
        for place in np.flatnonzero(scores.any(axis=1)):
            row = scores[place]
            least = np.partition(row, -k)[-k] if len(row) > k else 0
            found = np.flatnonzero((row > 0) & (row + still[first + place] >= least))
            rows.append(np.full(len(found), place))
            columns.append(found)
        row, column = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, columns))
        size = len(row)
        return pa.table({"slice": pa.array(np.full(size, slice_number), pa.int32()),
                         "bundle": pa.array(np.full(size, number), pa.int32()),
                         "item": pa.array(first + row, pa.int32()), "doc": docs[column],
                         "score": scores[row, column]})

    return run


def _search(docs: DataFrame, items: list[set[bytes]], k: int) -> DataFrame:
    """(item, id, score) with at least the ``k`` best documents of each item."""
    spark = docs.sparkSession
    known = sorted(set().union(*items))
    numbers = {term: i for i, term in enumerate(known)}
    counted = numbered(docs.mapInArrow(
        _count_terms(numbers), "id long, n long, terms array<int>, counts array<long>"), "doc", "document-terms")
    counted = settled(counted.where("n > 0"), "numbered-terms")
    totals = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs = totals["docs"]
    held = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[row["t"]] = row["count"]  # one row for each of the items' terms
    weights = np.array([term_weight(n_docs, int(df)) for df in held], np.int64)

    # Owners get terms by falling weight, each about the same number of postings.
    order = np.argsort(-weights, kind="stable")
    owner = np.zeros(len(known), np.int64)
    # The first owners' lists are short: a tenth of all postings each.
    share = np.cumsum(held[order]) / max(1, held.sum())
    owner[order] = np.searchsorted([0.1, 0.2, 0.5], share)[:len(order)]
    most = weights * 1_000_000
    left = np.zeros((OWNERS + 1, -(-len(items) // BUNDLE_ITEMS) * BUNDLE_ITEMS), np.int64)
    holders: dict[int, dict[int, list[int]]] = {}
    for item, terms in enumerate(items):
        bundle = holders.setdefault(item // BUNDLE_ITEMS, {})
        for term in map(numbers.get, terms):
            bundle.setdefault(term, []).append(item % BUNDLE_ITEMS)
            left[:owner[term], item] += most[term]
    holders = {b: {t: np.array(places) for t, places in found.items()} for b, found in holders.items()}

    slices = max(1, -(-n_docs // SLICE_DOCS))
    every_bundle = F.explode(F.sequence(F.lit(0), F.lit(len(holders) - 1)))
    owners = F.from_json(F.lit(str(owner.tolist())), "array<int>")
    placed = counted.select(F.pmod("doc", F.lit(slices)).cast("int").alias("slice"), "doc", "n",
                            F.arrays_zip("terms", "counts").alias("postings"))
    bundles = spark.createDataFrame([], _BUNDLE)
    for stage in range(OWNERS):
        own = placed.withColumn("own", F.filter("postings", lambda p: F.get(owners, p["terms"]) == stage))
        own = own.where(F.size("own") > 0).select(
            "slice", every_bundle.alias("bundle"), "doc", "n", F.col("own.terms").alias("terms"),
            F.col("own.counts").alias("counts"))
        visited = bundles.groupBy("slice", "bundle").cogroup(own.groupBy("slice", "bundle")).applyInArrow(
            _visit_owner(holders, weights, n_docs, totals["terms"], left[stage], k), _BUNDLE)
        bundles = settled(visited, "item-bundles")
    return bundles.join(counted.select("doc", "id"), "doc").select("item", "id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id",
                     item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    One row per item and ``rank``, from 1, with the document's id and ``score``;
    equal scores go by ascending id. A score adds up, over the item's distinct
    terms, the term's weight times a share that grows with its occurrences in
    the document and falls with the document's length. Texts that are null or
    without terms match nothing. Document ids are integers; rows that share an
    id are documents of their own, and rows without one come last among equals.
    Items that share id and text count once; those that share an id only are
    ranked each by itself. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    asked = numbered(items.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
                          .where("text IS NOT NULL").distinct(), "number", "search-items")
    asked = settled(asked, "numbered-items")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // PASS_BYTES)
    found = spark.createDataFrame([], "number long, id long, score long")
    for turn in range(passes):
        part = asked.where(F.pmod("number", F.lit(passes)) == turn).select("number", "text")
        rows = [(r["number"], set(terms_of(r["text"]))) for r in part.collect()]  # PASS_BYTES, about
        rows = [row for row in rows if row[1]]
        if rows:
            numbers = F.from_json(F.lit(str([number for number, _ in rows])), "array<long>")
            hits = _search(texts, [terms for _, terms in rows], k)
            found = found.union(hits.select(F.get(numbers, F.col("item")), "id", "score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.drop("text"), "number").select(
        F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
