"""Judge urls by lists of hosts and paths held in Bloom filter cascades.

A rule is a host and the start of a path, such as ``example.org/es/``; it fits
the host and all its subdomains. The keys that a url could match are the ends
of its host joined to the starts of its path, in the lengths that the rules
have. The urls' keys make up the whole universe that is ever looked up.

Level 1 of a cascade is a Bloom filter of the listed keys. It also lets some
other keys of the universe through; those are stored in level 2, the listed
keys which that holds by mistake in level 3, and so on until no mistake is
left. Looking up a key level by level is then exact for every key of the
universe, and needs no join: the filters are constants of a few bits for each
listed key.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tables import UPPER, small_table
from tonearm.sinks.tables import settled

# A cascade's bits travel in the query plan; larger lists are refused.
MAX_FILTER_BYTES = 64 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The url's host, A-Z lower-cased, and its path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def _bit(key: Column, level: int, probe: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * 64 + probe), key), F.lit(bits))


class Level:
    """One Bloom filter: 63 bits in each number of ``words``."""

    def __init__(self, keys: DataFrame, n_keys: int, error: float, number: int):
        self.number = number
        self.probes = max(1, round(math.log2(1 / error)))
        self.bits = max(63, math.ceil(n_keys * self.probes / math.log(2)))
        if self.bits > MAX_FILTER_BYTES * 8:
            raise ValueError(f"{n_keys} keys need more than {MAX_FILTER_BYTES} bytes of filter")
        bit = F.explode(F.array(*(_bit(F.col("key"), number, i, self.bits)
                                  for i in range(self.probes))))
        words = (keys.select(bit.alias("bit")).groupBy(F.expr("bit div 63").alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 63))")).alias("set")).collect())
        self.words = [0] * (self.bits // 63 + 1)
        for row in words:
            self.words[row["word"]] = row["set"]

    def holds(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for i in range(self.probes):
            bit = _bit(key, self.number, i, self.bits)
            word = F.get(words, F.floor(bit / 63).cast("int"))
            found = found & (F.getbit(word, F.pmod(bit, F.lit(63)).cast("int")) == 1)
        return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the ``listed`` keys from all others of ``universe``.

    Both have one column ``key`` without repeats; listed keys need not be in
    the universe.
    """
    n_listed = listed.count()
    if not n_listed:
        return []
    others = universe.join(listed, "key", "left_anti")
    n_others = others.count()
    inside, outside, n_inside = listed, others, n_listed
    error = min(0.5, max(1e-9, n_listed / (2 * n_others or 1)))
    levels: list[Level] = []
    while n_inside:
        levels.append(level := Level(inside, n_inside, error, len(levels)))
        wrong = settled(outside.where(level.holds(F.col("key"))), "filter-level")
        inside, outside, n_inside, error = wrong, inside, wrong.count(), 0.5
    return levels


def in_cascade(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.holds(key) & ~found
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (verdict, host and path start) pairs with the verdicts
    ``allow`` and ``block``. The longest rule that fits decides; ``rule`` is
    null and the verdict ``otherwise`` when none does, as for a null url. The
    four columns replace ones with these names.
    """
    if {v for v, _ in rules} - {"allow", "block"} or any("/" not in r for _, r in rules):
        raise ValueError("a rule is allow or block, and a host with the start of a path")
    named = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(f"`{url_col}`"))
    parted = named.select("*", host.alias("host"), path.alias("path"))
    shapes = sorted({(r.split("/")[0].count(".") + 1, len(r) - r.index("/")) for _, r in rules})
    fits = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.col("host") != "")
                   & (F.char_length("path") >= length),
                   F.concat(F.substring_index("host", ".", -labels),
                            F.left(F.col("path"), F.lit(length))))
            for labels, length in shapes]
    keys = F.array_compact(F.array(*fits)) if fits else F.array().cast("array<string>")
    spark = pages.sparkSession
    universe = settled(parted.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {verdict: build_cascade(
        small_table(spark, [{"key": r} for v, r in dict.fromkeys(rules) if v == verdict],
                    "key string"), universe) for verdict in ("block", "allow")}
    listed = F.filter(keys, lambda k: in_cascade(cascades["block"], k)
                      | in_cascade(cascades["allow"], k))
    longest = F.array_max(F.transform(listed, lambda k: F.struct(
        F.char_length(k).alias("length"), k.alias("key"))))["key"]
    ruled = parted.withColumn("rule", longest)
    return ruled.withColumn("verdict", F.when(F.col("rule").isNull(), otherwise).when(
        in_cascade(cascades["block"], F.col("rule")), "block").otherwise("allow"))
