"""The corpus jobs and the whole pipeline over a small folder, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tests.llm.rows import made_rows, made_text
from tests.llm.test_documents import LOWER, SPACE, WORD, components
from tonearm.llm import bpe, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder_texts() -> dict[int, tuple]:
    """(text, source) by id: the odd rows, texts for every quality rule, and lines of many documents."""
    rng = random.Random(8)
    texts = [r[1] for r in made_rows()]
    plain = [made_text(rng, 80) for _ in range(60)]
    texts += plain + [plain[0] + " #" * 7, plain[1] + " # * $ % & | < > #", plain[2].upper(),
                      "\n".join([plain[3]] + ["same line here"] * 3), " ".join("x" * 40 + str(i) for i in range(60))]
    texts += [f"Read more\n{made_text(rng, 90)}\nREAD MORE " for _ in range(15)]
    return {i: (t, ["a", "b", "c", "d", None][min(4, i % 9)]) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return folder_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, s, None if t is None else len(t)) for i, (t, s) in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def words(text):
    return WORD.findall(text or "")


def targets(sizes: dict) -> dict:
    """Each source's words to take: weights 5, 2, 1 in turn, at most three times its own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}
    found, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(found.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        found |= {s: 3.0 * sizes[s] for s in above} if above else share
        free = free - above if above else set()
    return found


def repeated_words(found):
    windows = Counter(zip(found, found[1:], found[2:]))
    return len({k for j in range(len(found) - 2) if windows[tuple(found[j:j + 3])] > 1 for k in range(j, j + 3)})


def symbols(text):
    return sum(c in "#*$%&|<>" for c in text)


def good(text):
    text = text or ""
    found, lines = words(text), [x for x in text.split("\n") if words(x)]
    kinds = [unicodedata.category(c) for c in text]
    return not (len(found) < 50 or 100 * repeated_words(found) > 50 * len(found) or 10 * symbols(text) > len(found)
                or 100 * len(set(lines)) < 60 * len(lines) or 2 * kinds.count("Lu") > sum(k[0] == "L" for k in kinds)
                or len(text) > 20 * (len(found) + 1))


def without_common_lines(docs: dict) -> dict:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = Counter(k for t in docs.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    return {i: t and "\n".join(x for x in t.split("\n") if held[key(x)] < 10) for i, t in docs.items()}


def test_the_mix_has_the_targets_of_its_weights(spark, folder, texts):
    sizes, taken = defaultdict(int), defaultdict(int)
    for text, source in texts.values():
        sizes[source] += len(words(text))
    expected = targets(sizes)
    assert len({round(t / sizes[s], 6) for s, t in expected.items()}) > 2
    for i, row in by_id(queries.source_mix(spark, folder)).items():
        text, source = texts[i]
        assert (row.size, row.source_size) == (len(words(text)), sizes[source])
        assert row.target == pytest.approx(expected[source])
        assert row.taken <= 3 * row.size
        taken[source] += row.taken


def test_quality_report(spark, folder, texts):
    got = by_id(queries.document_quality(spark, folder))
    for i, (text, _) in texts.items():
        assert (got[i].n_symbols, got[i].kept) == (symbols(text or ""), good(text)), i
    assert sum(not r.kept and not r.base_failed for r in got.values()) >= 4


def test_digests_of_shards_lines_and_tokens(spark, folder, texts):
    shards, lines = by_id(queries.document_shards(spark, folder)), by_id(queries.kept_lines(spark, folder))
    tokens = by_id(queries.token_digests(spark, folder))
    encoder = ranked_encoder()
    kept = without_common_lines({i: t for i, (t, _) in texts.items()})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for i, (text, _) in texts.items():
        data = (text or "").encode()
        assert shards[i].size == len(data) + 1
        assert shards[i].text_crc32 == (None if text is None else zlib.crc32(data))
        assert lines[i].kept_sha256 == digest((kept[i] or "").encode())
        assert tokens[i].decoded_sha256 == digest(data)
        if len(data) < 15_000:  # the library is slow on long words
            ids = encoder.encode_ordinary(text or "")
            assert (tokens[i].n_tokens, tokens[i].ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))


def test_the_pipeline_keeps_what_its_rules_keep(spark, folder, texts):
    docs = without_common_lines({i: t for i, (t, _) in texts.items() if good(t)})
    groups = components(docs, 5, 80)
    single = {i: t for i, t in docs.items() if groups[i][1] == i}
    assert 30 < len(single) < len(docs) < len(texts)
    sizes = defaultdict(int)
    for i, text in single.items():
        sizes[texts[i][1]] += len(words(text))
    encoder, taken, copies = ranked_encoder(), defaultdict(int), Counter()
    for row in corpus_pipeline.run(spark, folder).collect():
        assert encoder.decode(row.token_ids) == single[row.doc_id]
        taken[row.source] += len(words(single[row.doc_id]))
        copies[row.doc_id] += 1
    assert max(copies.values()) <= 3
    for source, target in targets(sizes).items():
        longest = max(len(words(t)) for i, t in single.items() if texts[i][1] == source)
        assert abs(taken[source] - target) <= longest


def ranked_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
