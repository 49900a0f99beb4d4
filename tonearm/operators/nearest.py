"""The nearest points of every point, found through a grid that follows the data.

Space is cut into cells of about ``CELL_POINTS`` points, by halving it where a
sample's points are halved. Each point is first compared with those in its own
cell. The distance of the k-th nearest there limits the search: only cells within
that distance can hold nearer ones, and the point visits just these. The result
is exact; the sample only decides how even the cells are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.sinks.tables import settled

CELL_POINTS = 2048
# Sample points for each cell.
SAMPLE_POINTS = 32
# Distances computed at once in a task: few enough to stay in a processor's cache.
STEP = 1 << 17
# Points that look for cells in their reach together.
WALK = 1 << 16

_FOUND = "point long, near array<struct<distance: double, point: long>>"


class Grid:
    """Cells made by cutting the sample in halves, ``depth`` times."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        width = sample.shape[1]
        self.axis = np.zeros((1 << depth) - 1, np.int64)
        self.cut = np.zeros((1 << depth) - 1)
        self.low, self.high = np.full((1, width), -np.inf), np.full((1, width), np.inf)
        parts = [sample]
        for level in range(depth):
            low, high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            halves = []
            for i, part in enumerate(parts):
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                node = (1 << level) - 1 + i
                self.axis[node], self.cut[node] = axis, cut
                high[2 * i, axis] = min(high[2 * i, axis], cut)
                low[2 * i + 1, axis] = max(low[2 * i + 1, axis], cut)
                above = part[:, axis] > cut
                halves += [part[~above], part[above]]
            parts, self.low, self.high = halves, low, high
        self.depth = depth

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        node, row = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[row, self.axis[node]] > self.cut[node])
        return node - ((1 << self.depth) - 1)

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the point, cell) for every cell within ``reach`` of a point.

        Each point goes down from the whole space, into both halves only where
        the cut is within its reach, so it never meets most of the cells.
        """
        found, leaves = [], (1 << self.depth) - 1
        waiting = [(np.arange(at, min(at + WALK, len(points))), np.zeros(min(WALK, len(points) - at), np.int64), 0)
                   for at in range(0, len(points), WALK)]
        while waiting:
            row, node, level = waiting.pop()
            if level == self.depth:
                cell = node - leaves
                gap = np.maximum(0, np.maximum(self.low[cell] - points[row], points[row] - self.high[cell]))
                near = (gap ** 2).sum(axis=1) <= reach[row] ** 2
                found.append((row[near], cell[near]))
                continue
            past = points[row, self.axis[node]] - self.cut[node]
            below, above = past <= reach[row], past >= -reach[row]
            row = np.concatenate([row[below], row[above]])
            node = np.concatenate([2 * node[below] + 1, 2 * node[above] + 2])
            # Points that reach many cells are followed in parts.
            waiting += [(row[at:at + 4 * WALK], node[at:at + 4 * WALK], level + 1)
                        for at in range(0, len(row), 4 * WALK)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows, cells = zip(*found)
        return np.concatenate(rows), np.concatenate(cells)


def _matrix(column, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, width)


def _nearest(asked: np.ndarray, asked_at: np.ndarray, held: np.ndarray, held_at: np.ndarray,
             k: int) -> pa.Table:
    """The ``k`` nearest of the points ``held`` for each of ``asked``, fewer if there are no more."""
    k = min(k, len(held))
    ids, distances = [np.zeros(0, np.int64)], [np.zeros(0)]
    step = max(1, STEP // max(1, len(held)))
    for at in range(0, len(asked) if k else 0, step):
        apart = np.zeros((len(asked_at[at:at + step]), len(held)))
        for axis in range(held_at.shape[1]):
            apart += (asked_at[at:at + step, axis, None] - held_at[:, axis]) ** 2
        best = np.argpartition(apart, k - 1, axis=1)[:, :k]
        ids.append(held[best].ravel())
        distances.append(np.sqrt(np.take_along_axis(apart, best, axis=1)).ravel())
    near = pa.StructArray.from_arrays([pa.array(np.concatenate(distances)), pa.array(np.concatenate(ids))],
                                      names=["distance", "point"])
    ends = pa.array(np.arange(len(asked) + 1, dtype=np.int32) * k)
    return pa.table({"point": asked, "near": pa.ListArray.from_arrays(ends, near)})


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """(point, near) for each of ``points`` (point long, at array<double>).

    ``near`` holds the distance and id of the ``k`` nearest points, itself
    included, nearest first. Ids are distinct, and so should the places be: many
    points in one place make a large cell.
    """
    n = points.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / CELL_POINTS))))
    # Each task picks its part of the sample; sorting all points for it would take one task.
    one_in = max(1, n // (SAMPLE_POINTS << depth))
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(one_in)) == 0).select("at").toArrow()["at"]
    if not len(sample):
        return points.sparkSession.createDataFrame([], _FOUND)
    width = len(sample[0])
    grid = Grid(_matrix(sample, width), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = grid.cell_of(_matrix(batch.column(1), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["point", "at", "cell"])

    def in_cell(table: pa.Table) -> pa.Table:
        ids, at = table["point"].to_numpy(), _matrix(table["at"], width)
        return _nearest(ids, at, ids, at, k).append_column("at", table["at"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column(1), width)
            row, cell = grid.within(at, batch.column(2).to_numpy())
            others = cell != grid.cell_of(at)[row]
            row = pa.array(row[others])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row),
                                              pa.array(cell[others])], names=["point", "at", "cell"])

    def from_outside(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _nearest(asked["point"].to_numpy(), _matrix(asked["at"], width),
                        held["point"].to_numpy(), _matrix(held["at"], width), k)

    placed = settled(points.select("point", "at").mapInArrow(place, "point long, at array<double>, cell long"),
                     "grid-points")
    # Comparing points takes long for their few bytes, so the number of tasks doesn't follow these.
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = settled(placed.repartition(spread, "cell").groupBy("cell").applyInArrow(in_cell, f"{_FOUND}, at array<double>"), "near-points")
    # With fewer than k points in its cell, a point looks everywhere.
    reach = F.when(F.size("near") < k, float("inf")).otherwise(F.array_max("near")["distance"])
    visits = own.select("point", "at", reach.alias("reach")).mapInArrow(
        visit, "point long, at array<double>, cell long")
    outside = visits.repartition(spread, "cell").groupBy("cell").cogroup(
        placed.repartition(spread, "cell").groupBy("cell")).applyInArrow(from_outside, _FOUND)
    return own.select("point", "near").union(outside).groupBy("point").agg(F.slice(
        F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))
