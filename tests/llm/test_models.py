"""Url filters, BPE, language identification, embeddings and the pipeline."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import made_documents, made_rows, no_documents
from tonearm.llm import bpe, embeddings, language, url_filter
from tonearm.llm.queries import RANK_FILE


def test_url_rules_match_plain_python(spark):
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("allow", "b.a.org/x"), ("block", "net/d")]
    hosts = ["a.org", "b.a.org", "A.ORG", "c.net", "org", "xorg", "a.org:80", ""]
    paths = ["", "/", "/x/y", "/x?q=/x/", "/d", "/D#/d"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "a.org/x/", "://", "http://"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    for row in url_filter.judge_urls(pages, rules).collect():
        url = row.url or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(r), r, v) for v, r in rules for at in [r.index("/")]
                if ("." + host).endswith("." + r[:at]) and path.startswith(r[at:])]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict), url
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, [], otherwise="block").collect()} == {"block"}


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where(F.pmod(F.crc32("key"), F.lit(40)) == 3)
    levels = url_filter.build_cascade(listed, universe)
    wrong = universe.where(url_filter.in_cascade(levels, F.col("key"))
                           != (F.pmod(F.crc32("key"), F.lit(40)) == 3))
    assert len(levels) > 1 and wrong.count() == 0


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def test_bpe_equals_the_library_and_decodes_back(spark, ranks):
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    encoder = bpe.Encoder(ranks, bpe.PATTERN)
    rng = random.Random(3)
    noise = ["".join(rng.choice("aeinst \néß1!") for _ in range(400)) for _ in range(30)]
    texts = [r[1] or "" for r in made_rows()] + noise + ["abab" * 2000, "<|endoftext|>"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text
    got = {r.doc_id: r.token_ids for r in bpe.encoded(made_documents(spark), ranks).collect()}
    assert got == {r[0]: library.encode_ordinary(r[1] or "") for r in made_rows()}
    assert bpe.encoded(no_documents(spark), ranks).count() == 0


def test_network_gradients_match_differences():
    tagger = language.ByteTagger(["a", "b", "c"], hidden=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    letters = np.array([[97, 98, 99, 97], [98, 98, 97, 100]])
    label = np.array([0, 2])
    _, slopes = tagger.gradients(letters, label)
    rng = np.random.default_rng(0)
    for name, weight in tagger.weights.items():
        rows = np.unique(letters) if name.endswith("_in") else np.arange(len(weight))
        at = (rng.choice(rows), *(rng.integers(n) for n in weight.shape[1:]))
        old, step = weight[at], 1e-3
        weight[at] = old + step
        up, _ = tagger.gradients(letters, label)
        weight[at] = old - step
        down, _ = tagger.gradients(letters, label)
        weight[at] = old
        assert slopes[name][at] == pytest.approx((up - down) / (2 * step), rel=0.02, abs=1e-4)


def test_long_words_are_cut_between_characters_with_overlap():
    for first, n in ((0x4E00, 90), (0x100, 80), (0x1F600, 60), (0xE0, 25), (0x4E00, 8), (0x4E00, 9)):
        word, end = "".join(map(chr, range(first, first + n))), 0
        pieces = language.split_words(word)
        for piece in pieces:
            at = word.index(piece.decode())
            assert len(piece) <= 24 and (at == 0 if end == 0 else at < end)
            end = at + len(piece.decode())
        assert end == n
    assert language.split_words("a" * 24 + " B") == [b"a" * 24, b"b"]


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two languages made up for the test: their syllables differ.
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "tek"], "bb": ["she", "run", "thi", "ost"]}
    rows = []
    for i in range(160):
        label = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(parts[label], k=3)) for _ in range(30)]
        rows.append((i, " ".join(words), label, "x"))
    rows += [(200, None, "aa", "x"), (201, "", "bb", "x"), (202, "12 34 !", None, "x"),
             (203, "kalomi" * 3000, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in
           language.identify_languages(docs, F.col("doc_id") % 4 < 2).collect()}
    assert all(got[i].lang_pred == ("aa", "bb")[i % 2] and 0.5 < got[i].score <= 1 for i in range(160))
    assert [(got[i].lang_pred, got[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert got[203].lang_pred == "aa"
    nothing = language.identify_languages(docs, F.lit(False))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_embedding_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VISITS", 7)  # of eight cells: nothing is missed
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 25)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    vectors = [(centres[i % 30] + rng.normal(0, 0.12, 8)).tolist() for i in range(400)]
    vectors += [vectors[0]] * 6 + [[3 * x for x in vectors[1]]]
    rows = [(i, v, i % 30 % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 8, 0), (n + 2, [None] + [1.0] * 7, 1),
             (n + 3, [float("nan")] * 8, 1), (n + 4, vectors[0], None), (n + 5, [], 0),
             (n + 6, [1.0, 2.0], 0), (n + 7, [float("inf")] + [1.0] * 7, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    part = np.array([r[2] for r in rows[:n]])
    near = (unit @ unit.T >= 0.93) & (part[:, None] == part)
    np.fill_diagonal(near, False)
    group = np.arange(n)
    for _ in range(n):
        group = np.minimum(group, np.where(near, group, n).min(axis=1))
    expected = {i: (int(near[i].sum()), int(group[i])) for i in range(n)}
    expected |= {i: (0, i) for i in range(n, len(rows))}
    got = embeddings.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("n_cells", [4, 16, 64])
def test_near_copies_share_a_cell_whatever_the_number_of_cells(spark, monkeypatch, n_cells):
    monkeypatch.setattr(embeddings, "LEAST_CELLS", n_cells)
    rng = np.random.default_rng(2)
    base = embeddings.unit(rng.normal(size=(600, 32)))
    noise = rng.normal(size=base.shape)
    noise = embeddings.unit(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    copies = 0.94 * base + np.sqrt(1 - 0.94 ** 2) * noise
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, copies]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    groups = {r.vec_id: r.component_id for r in embeddings.near_duplicate_vectors(table).collect()}
    assert sum(groups[600 + i] == i for i in range(600)) >= 0.97 * 600


def test_every_pipeline_stage_takes_odd_and_no_documents(spark):
    columns = ["doc_id", "text", "lang", "source"]
    for docs in (made_documents(spark), no_documents(spark)):
        docs = docs.select(*columns, F.length("text").cast("long").alias("n_chars"))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == docs.columns, name
            assert stage(spark, docs, "").count() <= 3 * docs.count()
        assert "token_ids" in corpus_pipeline.tokens(spark, docs, "").columns
