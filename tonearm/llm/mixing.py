"""Mix sources to target weights by systematic sampling.

A source's target share of the words decides how many copies of each of its
documents are expected, within a tenth. The documents of a source are laid along a line, each
as long as its expected copies; one random offset shifts the line, and a
document is emitted once for every whole number that it covers. So each
document gets its expected number of copies, rounded down or up, and a source
as a whole is off by less than one document. The line runs from short to long
documents, so that copies are spread evenly over all lengths. Of ``TRIALS``
random offsets, each with a slightly different number of expected copies, a
source takes the one that brings its words closest to the target; this matters
for sources of a few documents.

Running sums come in two steps, so that no task holds a whole source: documents
fall into bands of similar size and, within a band, into slices; sums run inside
each slice, and start from the sum of all slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.tables import row_hash, sortable
from tonearm.sinks.tables import settled

MAX_COPIES = 3
TRIALS = 32
# Documents in one slice, about, at most.
SLICE_ROWS = 100_000


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, weight) with the words to take, ``target``.

    The sources share the sum of all sizes by weight, but none goes over
    ``max_copies`` times its own size; the excess is shared again by weight
    among the others until none is above. One row per source; sources may be
    many, as each round only brings two sums to the driver.
    """
    cap = F.col("source_size") * float(max_copies)
    per_weight, last = 0.0, -1.0
    while per_weight > last:
        last = per_weight
        capped = cap <= F.col("weight") * F.lit(last)
        row = sizes.agg(F.sum("source_size").alias("total"),
                        F.sum(F.when(capped, cap).otherwise(0.0)).alias("taken"),
                        F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weights")
                        ).first()
        if not row["weights"] or row["total"] is None:
            break
        per_weight = max(last, (row["total"] - row["taken"]) / row["weights"])
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)))


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight`` to each source: the given ones in turn, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))


def mix_sources(docs: DataFrame, size: Column, weigh, source_col: str = "source",
                id_col: str = "doc_id", seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` measures a document, and ``weigh`` adds a column ``weight`` to the
    table (source, source_size). Documents with ``copies`` 0 are not in the mix.
    A null source is a source of its own. Sizes of null count as 0. The result
    depends on the rows and the seed only; equal rows can take each other's
    place. The columns replace ones with these names.
    """
    named = docs.drop("size", "source_size", "target", "copies")
    sized = named.select("*", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                         F.col(f"`{source_col}`").alias("_source"))
    # Eight bands for each doubling of the size, numbered from the smallest.
    band = F.floor(8 * F.log2(F.col("size") + 1.0)).cast("int")
    place = row_hash(named, id_col, seed)
    sized = sized.withColumn("_band", band).withColumn("_place", place)
    narrow = settled(sized.select("_source", "_band", "_place", "size"), "mix-sizes")

    bands = narrow.groupBy("_source", "_band").agg(F.count("*").alias("rows"),
                                                   F.sum("size").alias("words"))
    bands = settled(bands, "mix-bands")
    sources = bands.groupBy(F.col("_source").alias("source")).agg(
        F.sum("words").alias("source_size"))
    targets = settled(source_targets(settled(weigh(sources), "mix-weights"), max_copies),
                      "mix-targets")
    # A source has a few hundred bands at most, however many its documents.
    before = Window.partitionBy("_source").orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1)
    lines = settled(bands.select(
        F.col("_source").alias("_s"), F.col("_band").alias("_b"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"),
        F.ceil(F.col("rows") / SLICE_ROWS).cast("int").alias("_slices")), "mix-lines")
    ranked = _ranked(narrow, lines, []).join(
        targets, F.col("_source").eqNullSafe(F.col("source")))
    trials = ranked.groupBy("_source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("source_size"),
        *(F.sum(F.col("size") * _copies(*_trial(seed, i), max_copies)).alias(f"_{i}")
          for i in range(TRIALS)))
    closest = F.array_min(F.array(*(F.struct(
        F.abs(F.col(f"_{i}") - F.col("target")).alias("off"), _trial(seed, i)[0].alias("offset"),
        _trial(seed, i)[1].alias("rate")) for i in range(TRIALS))))
    chosen = settled(trials.select(F.col("_source").alias("_s3"), "target", "source_size",
                                   closest.alias("_trial")), "mix-offsets")
    copied = _ranked(sized, lines, sortable(named)).join(
        chosen, F.col("_source").eqNullSafe(F.col("_s3")))
    return copied.select(*(F.col(f"`{c}`") for c in named.columns), "size", "source_size", "target",
                         _copies(F.col("_trial.offset"), F.col("_trial.rate"), max_copies)
                         .cast("int").alias("copies"))


def _trial(seed: int, i: int) -> tuple[Column, Column]:
    """A random offset of the line, and a factor of 0.9 to 1.1 for its length."""
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.lit(i), F.col("_source")), F.lit(998)) + 1) / 1000
    return offset, F.lit(1 + (i % 9 - 4) / 40)


def _copies(offset: Column, rate: Column, max_copies: int) -> Column:
    """Whole numbers that the document covers on its source's shifted line."""
    expected = F.when(F.col("source_size") > 0, F.least(
        rate * F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(1.0)
    return (F.floor((F.col("_rank") + 1) * expected + offset)
            - F.floor(F.col("_rank") * expected + offset))


def _ranked(sized: DataFrame, lines: DataFrame, ties: list[str]) -> DataFrame:
    """``sized`` with ``_rank``, a document's place from 0 on its source's line."""
    placed = (sized.join(lines, F.col("_source").eqNullSafe(F.col("_s"))
                         & (F.col("_band") == F.col("_b")))
                   .withColumn("_slice", F.pmod("_place", "_slices").cast("int")))
    # Only split bands need their slices' counts.
    counts = (placed.where("_slices > 1").groupBy("_s", "_b", "_slice")
                    .agg(F.count("*").alias("rows")))
    earlier = Window.partitionBy("_s", "_b").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_s").alias("_s2"), F.col("_b").alias("_b2"),
                           F.col("_slice").alias("_slice2"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_s", "_b", "_slice").orderBy(
        "size", "_place", *(f"`{c}`" for c in ties))
    rank = F.row_number().over(inside) - 1 + F.col("_before") + F.coalesce("_start", F.lit(0))
    return placed.join(starts, F.col("_s").eqNullSafe(F.col("_s2")) & (F.col("_b") == F.col("_b2"))
                       & (F.col("_slice") == F.col("_slice2")), "left").withColumn("_rank", rank)


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as its ``copies`` say."""
    copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").withColumn("_copy", copy).drop("_copy")
