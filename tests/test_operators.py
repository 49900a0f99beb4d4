"""Reusable operators against brute force on invented inputs."""

from __future__ import annotations

import os
import random

import pytest

from tonearm import cli
from tonearm.operators.components import connected_components
from tonearm.operators.joins import lookup_join


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_hub = {}
    for n, h in links:
        by_hub.setdefault(h, []).append(n)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain_a_hub_and_singletons(spark):
    # Invented graph: a 40-node chain linked pairwise through hubs, listed in
    # reverse so labels must travel far, one hub shared by 30 nodes, and
    # nodes without links.
    chain = [f"c{i:03d}" for i in range(40)]
    links = [(chain[i], f"h{i}") for i in range(39)] + [(chain[i + 1], f"h{i}") for i in range(39)]
    star = [f"s{i:03d}" for i in range(30)]
    links += [(s, "big") for s in star]
    lonely = ["z1", "z2"]
    nodes = chain[::-1] + star + lonely
    got = {r.n: r.component for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "n string"),
        spark.createDataFrame(links, "n string, h string"), "n", "h").collect()}
    assert got == _union_find(nodes, links)


def test_lookup_join_broadcasts_or_falls_back(spark):
    # Invented rows: most rows under one file, a small per-file lookup.
    large = spark.createDataFrame([("f1", i) for i in range(200)] + [("f2", 1), ("f3", 2)],
                                  "f string, v int")
    lookup = spark.createDataFrame([("f1", 10), ("f2", 20)], "f string, w int")
    small = sorted(tuple(r) for r in lookup_join(large, lookup, "f").collect())
    fallback = sorted(tuple(r) for r in lookup_join(large, lookup, "f", max_bytes=1).collect())
    plain = sorted(tuple(r) for r in large.join(lookup, "f").collect())
    assert small == fallback == plain
    left = lookup_join(large, lookup, "f", "left", max_bytes=1)
    assert left.where("w IS NULL").count() == 1


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    from tests.conftest import sample
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hottest_genres" in names and "songs_of" not in names
    out = os.path.join(scratch, "hg")
    assert cli.main(["query", "hottest_genres", "--tables", sample("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


@pytest.mark.parametrize("n", [200, 2000])
def test_components_of_a_chain_in_random_order(spark, n):
    ids = list(range(n))
    random.Random(n).shuffle(ids)
    links = [(ids[i], i) for i in range(n)] + [(ids[i + 1], i) for i in range(n - 1)]
    nodes = spark.range(n).withColumnRenamed("id", "n")
    got = connected_components(nodes, spark.createDataFrame(links, "n long, h long"), "n", "h")
    assert [tuple(r) for r in got.groupBy("component").count().collect()] == [(0, n)]
