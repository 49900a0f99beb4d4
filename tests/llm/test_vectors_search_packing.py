"""Whitening, ranked search and packing against plain Python on small odd tables."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import made_documents, made_rows, made_text, no_documents
from tonearm.llm import lexical_search, packing, whitening
from tonearm.llm.queries import WORD_FILE
from tonearm.llm.tables import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("cells", [1 << 19, 30])
def test_whitened_vectors_match_numpy(spark, monkeypatch, cells):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", cells)  # 30: blocks of five rows
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(3)
    good = rng.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5] + 1
    good = [*good.tolist(), *[good[0].tolist()] * 30]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(None, good[1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(table).collect()

    x = np.floor(256 * np.array(good))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    assert Counter(r.vec_id for r in got) == {i: 4 for i in [*range(len(good)), None]}
    for row in got:
        at = 1 if row.vec_id is None else row.vec_id
        assert abs(row.whitened) == pytest.approx(abs(expected[at, row.component - 1]), abs=1e-9)
        assert row.deviation == ((n * x[at] - sums) ** 2).sum() and row.n == n
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(covariance))
        assert row.identity_error < 1e-9
    # An axis has one sign for all rows.
    signs = {(r.component, r.whitened * expected[r.vec_id, r.component - 1] > 0) for r in got if r.vec_id}
    assert len(signs) == 4
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 0 OR vec_id >= 60")).count() == 0


def test_deviations_are_exact_beyond_double_precision():
    x = np.array([[3_000_000_001, 5], [-7, 1]])
    exact = [sum((3 * a - s) ** 2 for a, s in zip(row, (11, 2))) for row in x.tolist()]
    assert exact[0] > 1 << 63
    assert whitening.squared_deviations(x, 3, [11, 2]) == [None, exact[1]]
    assert whitening.squared_deviations(x // 5, 3, [11, 2])[0] == (3 * 600_000_000 - 11) ** 2 + 1


def best_documents(docs, items, k):
    """(item id, rank, document id, score) by scoring every document for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("slice_docs, bundle_items, pass_bytes", [(16384, 256, 1 << 24), (9, 3, 300)])
def test_ranked_documents_match_scoring_them_all(spark, monkeypatch, slice_docs, bundle_items, pass_bytes):
    monkeypatch.setattr(lexical_search, "SLICE_DOCS", slice_docs)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle_items)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    rng = random.Random(8)
    items = [(i, made_text(rng, 20)) for i in range(12)] + [
        (20, None), (21, ""), (22, "?!"), (23, "HA one été"), (24, "unheard words"),
        (None, "menu w1"), (25, "w2 w3"), (25, "w4")]
    table = spark.createDataFrame([(*row, "x") for row in [*items, items[0]]],
                                  "item_id long, text string, rank string")
    docs = made_documents(spark)
    got = lexical_search.ranked_documents(docs, table, k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = best_documents([r[:2] for r in made_rows()], items, 5)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert lexical_search.ranked_documents(no_documents(spark), table).count() == 0
    assert lexical_search.ranked_documents(docs, table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("task_items", [100_000, 12])
def test_packed_pieces_are_whole_and_gapless(spark, monkeypatch, vocabulary, task_items):
    monkeypatch.setattr(packing, "TASK_ITEMS", task_items)
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    rows = packing.pack_documents(made_documents(spark), vocabulary, window=512).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    total = 0
    for i, text, *_ in made_rows():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        assert sorted(pieces[i]) == [
            (p, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
            for p, at in enumerate(range(0, len(ids), 512))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.03 * total / 512 + 1
    assert packing.pack_documents(no_documents(spark), vocabulary).count() == 0


def test_white_space_parts_tokens_as_in_the_library(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    rng = random.Random(6)
    letters = "aB's\t\n\x0b\x0c\r \x1c\x85\xa0 ́e　ΑΣ1٣!<|endoftext|>😀İß가"
    texts = ["".join(rng.choices(letters, k=60)) for _ in range(400)] + ["<|endoftext|> x", "it's  'll"]
    texts += ["".join(rng.choices("aBt 'sdl1_-.", k=60)) for _ in range(400)]
    got = packing.WordTokens(vocabulary).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


def test_items_that_never_fit_together_end_the_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_ITEMS", 50)
    items = spark.range(400).selectExpr("id AS item", "60L AS size")
    rows = packing.packed(items, 100).collect()
    assert all(r.item == r.sequence and r.shift == 0 for r in rows) and len(rows) == 400
