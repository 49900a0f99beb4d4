"""Near-duplicate embeddings: vectors at a cosine of ``threshold`` or more link.

Spherical k-means on a sample gives cell centres, and every vector goes to the
``VISITS`` cells whose centres are closest. Two vectors are compared where they
share a cell; their link counts in the lowest-numbered one they share. Linked
vectors have nearly the same closest centres: of random pairs in 64 dimensions
that just reach a cosine of 0.93, more than 98% share a cell of 512, and nearly
all closer ones do. The number of cells grows with the table, so a cell doesn't.
In each cell, cosines are computed in double precision by blocked matrix
products. Cells over ``BLOCK_ROWS`` vectors are cut into blocks and every pair
of blocks is a task's work of its own.

Copies of a vector are compared once. A block returns each vector's number of
links and one member of its group there, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.shingle_join import groups_of_pairs
from tonearm.sinks.tables import settled

# Vectors that the centres are fitted to: this many, or more where there are many cells.
SAMPLE_ROWS = 16384
SAMPLE_PER_CELL = 8
LEAST_CELLS = 8
ROWS_PER_CELL = 8192
VISITS = 4
BLOCK_ROWS = 2048

_PLACED = "id long, copies long, part string, visits binary, cell int, vector binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres; ``vectors`` are unit vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def closest_cells(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The ``VISITS`` cells with the closest centres for each vector, in ascending order."""
    visits = min(VISITS, len(centres))
    step = max(1, (1 << 22) // len(centres))
    found = [np.argpartition(-(vectors[at:at + step] @ centres.T), visits - 1, axis=1)[:, :visits]
             for at in range(0, len(vectors), step)]
    return np.sort(np.concatenate(found), axis=1).astype("<i4")


def _place(centres: dict[int, np.ndarray]):
    """Rows to one row for each cell that a vector visits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                vectors = unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
                # Vectors of another length than the sample's share one cell.
                cells = closest_cells(vectors, centres.get(size, np.zeros((1, size))))
                data = pd.DataFrame({
                    "id": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(),
                    "part": rows["part"].to_numpy() + f"/{size}", "visits": [c.tobytes() for c in cells],
                    "cell": list(cells), "vector": [v.tobytes() for v in vectors]})
                yield data.explode("cell").astype({"cell": "int32"})

    return run


def block_groups(near: np.ndarray) -> np.ndarray:
    """The smallest row of each row's group; ``near`` is a symmetric link matrix."""
    label = np.arange(len(near))
    while True:
        least = label.copy()
        for at in range(0, len(near), 256):
            here = near[at:at + 256]
            least[at:at + 256] = np.minimum(
                label[at:at + 256], np.where(here, label, len(near)).min(axis=1))
        np.minimum.at(least, label, least.copy())
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(threshold: float):
    """One block, or a pair of blocks, of a cell to (id, linked, root)."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
        visits = np.frombuffer(b"".join(rows["visits"]), "<i4").reshape(len(rows), -1)
        block, cell, across = rows["block"].to_numpy(), rows["cell"].iloc[0], rows["across"].iloc[0]
        near = np.zeros((len(rows), len(rows)), dtype=bool)
        for at in range(0, len(rows), 512):
            part = slice(at, at + 512)
            near[part] = vectors[part] @ vectors.T >= threshold
            if across:
                near[part] &= block[part, None] != block
            a, b = np.nonzero(near[part])
            lower = np.where(visits < cell, visits, -1)
            counted = np.zeros(len(a), bool)
            for i in range(visits.shape[1]):  # links that count in a lower cell
                mine = lower[part, i][a]
                counted |= (mine >= 0) & (mine[:, None] == visits[b]).any(axis=1)
            near[at + a[counted], b[counted]] = False
        np.fill_diagonal(near, False)
        ids = rows["id"].to_numpy()
        linked = near.astype(np.float64) @ rows["copies"].to_numpy(np.float64) \
            if len(rows) <= 512 else np.concatenate([
                near[at:at + 512] @ rows["copies"].to_numpy() for at in range(0, len(rows), 512)])
        found = pd.DataFrame({"id": ids, "linked": linked.astype(np.int64),
                              "root": ids[block_groups(near)]})
        return found[found["linked"] > 0]

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", part_col: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Links are never false; a few of those near the threshold may be missed, as
    told above. Only vectors with the same value in ``part_col`` are compared. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the one representative of each
    group, whose id that is. Vectors that are null, empty or zero, or hold null
    or non-finite numbers, and those with a null part link with nothing; nor do
    vectors of different lengths. Ids are distinct integers. Other columns are
    ignored, whatever their names.
    """
    vector = F.col(f"`{vector_col}`")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                          F.col(f"`{part_col}`").cast("string").alias("part"),
                          vector.cast("array<double>").alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
             & F.exists("vector", lambda x: x != 0) & F.col("part").isNotNull())
    rows = rows.select("id", F.when(sound, F.col("part")).alias("part"),
                       F.when(sound, F.col("vector")).alias("vector"))
    # Two hashes of the numbers tell distinct vectors apart.
    same = [F.xxhash64("part", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "part").alias("b")]
    named = settled(rows.select("*", *same), "vectors")
    good = named.where("vector IS NOT NULL")
    classes = settled(good.groupBy("a", "b").agg(F.min("id").alias("id"),
                                                 F.count("*").alias("copies")), "vector-classes")
    distinct = good.join(classes, ["a", "b", "id"]).select("id", "copies", "part", "vector")

    n = classes.count()
    k = max(LEAST_CELLS, -(-n // ROWS_PER_CELL))
    sample = (distinct.orderBy(F.xxhash64("id"), "id").limit(max(SAMPLE_ROWS, SAMPLE_PER_CELL * k))
                      .select("vector").toPandas()["vector"])
    centres = {}
    if len(sample):
        size = int(sample.map(len).mode()[0])
        known = unit(np.stack(sample[sample.map(len) == size].to_numpy()).astype(np.float64))
        centres[size] = spherical_kmeans(known, min(k, len(known)))
    placed = settled(distinct.mapInPandas(_place(centres), _PLACED), "vector-cells")
    cells = placed.groupBy("part", "cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocked = (placed.join(cells, ["part", "cell"])
                     .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .withColumn("low", F.least("block", "other"))
                     .withColumn("high", F.greatest("block", "other"))
                     .withColumn("across", F.col("low") < F.col("high")))
    linked = settled(
        blocked.select("id", "copies", "part", "visits", "cell", "vector", "block", "low", "high",
                       "across").groupBy("part", "cell", "low", "high")
        .applyInPandas(_compare(threshold), "id long, linked long, root long"), "vector-links")
    groups = groups_of_pairs(classes.select("id"),
                             linked.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    links = linked.groupBy("id").agg(F.sum("linked").alias("linked"))
    told = (classes.join(links, "id", "left").join(groups, "id").select(
        "a", "b", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("group").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (named.select("id", "a", "b", F.col("vector").isNotNull().alias("good"))
                 .join(told.withColumn("good", F.lit(True)), ["a", "b", "good"], "left")
                 .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (component == F.col("id")).alias("kept")))
