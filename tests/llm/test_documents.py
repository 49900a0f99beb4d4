"""Document operators against plain Python on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import made_documents, made_rows, made_text, no_documents
from tonearm.llm import licenses, line_dedup, mixing, quality, sharding, shingle_join
from tonearm.llm.tables import UPPER, let, row_hash, words_of

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans(UPPER, UPPER.lower())
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple]:
    """Sizes and groups by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} \
            if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and group[i] != group[j] and \
                        100 * len(a & b) >= percent * len(a | b):
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if v == high else v for k, v in group.items()}
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, width, percent):
    got = shingle_join.near_duplicate_groups(made_documents(spark), width=width, percent=percent)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == components(
        {r[0]: r[1] for r in made_rows()}, width, percent)


def test_short_texts_with_a_common_passage_match_all_pairs(spark):
    rng = random.Random(9)
    texts = {}
    for i in range(240):
        words = made_text(rng, rng.randrange(1, 40), 10**5).split()
        words = (texts[rng.randrange(i)].split() if i and i % 3 == 0 else
                 [*words[:20], "one common passage here", *words[20:]])
        for _ in range(rng.randrange(2)):
            words[rng.randrange(len(words))] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    got = {r[0]: (r[1], r[2]) for r in
           shingle_join.near_duplicate_groups(docs, width=4, percent=85).collect()}
    assert got == components(texts, 4, 85)


def test_sets_never_meet_through_a_common_shingle(spark):
    sets = spark.createDataFrame([(i, [7, *range(100 * i, 100 * i + 30)]) for i in range(1, 60)],
                                 "id long, shingles array<long>").coalesce(1)
    keys = {r.id: r["keys"] for r in shingle_join.rare_keys(sets, 85).collect()}
    assert all(len(k) == 31 - 27 + 1 and 7 not in k for k in keys.values())


def test_a_chain_in_a_cell_of_several_blocks_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CELL_ROWS", 20)
    words = made_text(random.Random(1), 150, 10**6).split()
    texts = {}
    for i in range(90):
        words[(7 * i) % 150] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = shingle_join.near_duplicate_groups(docs, width=4, percent=85)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == components(texts, 4, 85)


def test_rows_with_one_id_have_the_links_of_all_their_texts(spark):
    texts = [made_text(random.Random(i), 100, 10**6) for i in range(6)]
    rows = [(1, t) for t in texts] * 2 + [(i + 10, f"{t} end") for i, t in enumerate(texts)]
    rows += [(30, "alone in this table")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r[0], r[2]) for r in shingle_join.near_duplicate_groups(docs).collect()}
    assert got == {(1, 1), (30, 30), *((i + 10, 1) for i in range(6))}


def test_line_dedup_drops_frequent_lines_everywhere(spark):
    rows = made_rows()
    docs = Counter(k for r in rows for k in
                   {line.strip(SPACE).translate(LOWER) for line in (r[1] or "").split("\n")} if k)
    got = {r.doc_id: r for r in line_dedup.without_frequent_lines(made_documents(spark)).collect()}
    assert docs["menu"] == 13
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if docs[x.strip(SPACE).translate(LOWER)] < 10]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].text == (None if text is None else "\n".join(kept))
        assert got[i].shard == "x"


def test_quality_measures_match_plain_python(spark):
    got = {r.doc_id: r for r in quality.measure_documents(made_documents(spark)).collect()}
    for i, text, *_ in made_rows():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1
                    for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    good = {r.doc_id for r in quality.good_documents(made_documents(spark)).collect()}
    assert good == {i for i, r in got.items() if r.kept}


@pytest.mark.parametrize("packed", [10**9, 3])
def test_repeated_words_of_packed_and_of_long_texts(spark, monkeypatch, packed):
    monkeypatch.setattr(quality, "PACKED_WORDS", packed)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)] + ["a b c d " * 20_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", let(words_of(docs["text"]), quality.repeated_words)).collect()
    for text, found in got:
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        assert found == len({k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1
                             for k in (j, j + 1, j + 2)})


def test_rows_without_an_id_spread_over_slices_and_cells(spark):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, null, id) AS doc_id", "'a' AS source",
                                        "concat('text ', id) AS text", "map('k', id) AS extra")
    sharded = sharding.assign_shards(docs, 4)
    assert sharded.count() == 3000 and sharded.schema["extra"] == docs.schema["extra"]
    assert docs.where("doc_id IS NULL").select(row_hash(docs, "doc_id")).distinct().count() == 1000
    mixed = mixing.mix_sources(docs, F.length("text"), lambda s: mixing.cycled_weights(s, [1]))
    assert mixed.where("copies = 1 AND extra['k'] IS NOT NULL").count() > 2500


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, f"s{min(3, rng.randrange(12))}" if i % 50 else None, rng.randrange(1, 900))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")

    def mix(frame):
        return sorted(map(tuple, mixing.mix_sources(
            frame, frame["words"], lambda s: mixing.cycled_weights(s, [5, 2, 1])).collect()))

    got = mix(docs)
    assert got == mix(docs.repartition(5))
    taken, target = defaultdict(int), {}
    for _, source, _, size, source_size, wanted, copies in got:
        assert 0 <= copies <= 3
        assert wanted <= 3 * source_size
        taken[source] += size * copies
        target[source] = wanted
    assert sum(target.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in target)


def test_hot_bands_split_in_slices_keep_the_rate(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    docs = spark.range(2000).selectExpr("id AS doc_id", "if(id < 1500, 'a', 'b') AS source", "7 AS w")
    mixed = mixing.mix_sources(docs, docs["w"], lambda s: mixing.cycled_weights(s, [1, 1]))
    copies = Counter((r.source, r.copies) for r in mixed.collect())
    assert copies["b", 2] == 500
    assert copies["a", 1] == pytest.approx(1000, abs=2)


def test_shards_are_full_gapless_and_move_little(spark):
    docs = made_documents(spark)
    rows = sharding.assign_shards(docs, 4).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == len(made_rows())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    many = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(many, n).collect()}
                     for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_licences_found_by_phrase_and_by_template(spark):
    # Notices made up for the test.
    texts = ["Code. ALL rights\nreserved, cc by cc-by", "Released under MIT License!", None, "",
             "This work is licensed under the GNU General Public License, version 3.",
             "licensed under the apache foundation", "call rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.find_licenses(docs, threshold=0.8, tags={}).collect()}
    assert got[0] == (8, 3, 1, 6, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert got[1] == (4, 0, None, None, "", "mit", 0.8)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][4:] == ("gpl", "gpl,gpl-3", 1.0)
    assert got[5][5] == got[6][5] == ""


def labels_of(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


def test_every_licence_of_a_line_is_found(spark):
    # Notices made up for the test.
    apache, mit = "Licensed under the Apache License, Version 2.0", "Released under the MIT License."
    gpl = "This work is licensed under the GNU General Public License, version "
    lgpl = gpl.replace("General", "Lesser General")
    texts = {f"{apache} or the MIT license": "apache-2.0,mit",
             f"{mit} {'word ' * 500} {apache}. {'word ' * 45} Licensed under CC BY-SA 4.0":
                 "apache-2.0,cc-by,cc-by-sa,mit",
             "Licensed under CC BY 4.0.": "cc-by",
             "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
             f"{gpl}3.": "gpl,gpl-3", f"{gpl}2 or 3": "gpl,gpl-2,gpl-3", f"{gpl}1": "gpl",
             f"{gpl}3, or the Apache License, Version 2.0": "apache-2.0,gpl,gpl-3",
             f"Tee mit Milch. {apache}. Mit Grüßen": "apache-2.0",
             "Licensed under CC BY-NC 4.0. Sa maison": "cc-by,cc-by-nc", f"{gpl}3. 2 files": "gpl,gpl-3",
             f"{lgpl}3": "gpl,lgpl", "Licensed under the Mozilla Public License, Version 2.0": "mpl-2.0"}
    assert labels_of(spark, list(texts)) == list(texts.values())


def test_standard_notices_get_the_label_of_their_own_variant(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    # The notices that the licences themselves ask authors to put in their files.
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of "
              "the GNU {}General Public License as published by\nthe Free Software Foundation, either version "
              "{} of the License, or (at your option) any later version.")
    texts = {creative.format(""): "cc-by", creative.format("-NonCommercial"): "cc-by-nc",
             creative.format("-ShareAlike"): "cc-by-sa", creative.format("-NoDerivatives"): "cc-by-nd",
             creative.format("-NonCommercial-ShareAlike"): "cc-by-nc-sa",
             creative.format("-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
             header.format("", 3): "gpl,gpl-3", header.format("", 2): "gpl,gpl-2",
             header.format("Affero ", 3): "agpl-3,gpl", header.format("Lesser ", 3): "gpl,lgpl",
             "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy "
             "of the MPL was not distributed with this file, You can obtain one": "mpl-2.0",
             "// SPDX-License-Identifier: MIT": "mit", "MIT License\n\nCopyright (c) 2020 A": "mit",
             "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "Licensed under the Apache License, "
             "Version 2.0 (the \"License\"); you may not use this file": "apache-2.0", "commit license": ""}
    assert labels_of(spark, list(texts)) == list(texts.values())


def test_the_containment_join_finds_what_comparing_all_templates_finds(spark):
    rng = random.Random(13)
    templates = list(licenses.TEMPLATES)
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 4)):
            notice = rng.choice(templates).split()
            for _ in range(rng.randrange(3)):
                notice[rng.randrange(len(notice))] = rng.choice(["x", "license", "the", "version"])
            words += [*["filler"] * rng.randrange(50), *notice]
        texts.append(" ".join(words))
    known = sorted({w for t in templates for w in t.split()}.union(licenses.NAMES, *licenses.AFTER.values()))
    width = max(len(t.split()) for t in templates) + licenses.SLACK
    expected = []
    for text in texts:
        held = [(at, w) for at, w in enumerate(text.split()) if w in known]
        found = {p for p in licenses.PHRASES if f" {p} " in f" {text} "}
        labels = {licenses.PHRASES[p] for p in found} | {
            label for tag, label in licenses.TAGS.items() if f" {tag} " in f" {text} "}
        for first in range(-width, len(text.split()), width):
            block = [(at - first, w) for at, w in held if first <= at < first + 3 * width]
            labels |= {label for label, _ in licenses.notices_in(
                block, licenses.TEMPLATES, licenses.THRESHOLD, width)}
        expected.append(",".join(sorted(labels)))
    assert labels_of(spark, texts) == expected
    assert len(set(expected)) > 20


def test_wrapped_licences_are_found_and_scattered_words_are_not(spark):
    # Notices made up for the test.
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted")
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy"
    texts = {bsd: "bsd", mit: "mit", bsd.replace("\n", " "): "bsd",
             " filler filler filler ".join(mit.split()): ""}
    texts |= {f"{'filler ' * n}{mit}\n{bsd}": "bsd,mit" for n in range(1, 70)}
    assert labels_of(spark, list(texts)) == list(texts.values())


def test_operators_take_an_empty_table(spark):
    docs = no_documents(spark)
    assert shingle_join.near_duplicate_groups(docs).count() == 0
    assert line_dedup.without_frequent_lines(docs).count() == 0
    assert quality.measure_documents(docs).count() == 0
    assert sharding.assign_shards(docs, 3).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert mixing.mix_sources(docs, docs["n_words"],
                              lambda s: mixing.cycled_weights(s, [1])).count() == 0


def test_texts_are_whole(spark):
    text = "end " * 400_000 + "menu"
    docs = spark.createDataFrame([(i, text if i == 0 else "menu") for i in range(10)],
                                 "doc_id long, text string")
    row = line_dedup.without_frequent_lines(docs).where("doc_id = 0").first()
    assert hashlib.md5(row.text.encode()).digest() == hashlib.md5(text.encode()).digest()
