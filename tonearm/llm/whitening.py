"""Whiten embeddings: put them on uncorrelated axes of unit variance.

Entries are rounded to whole 256ths first, so that copies and sums are exact.
The covariance is taken over the distinct vectors. They are centred, indexed as
the rows of a distributed block matrix and multiplied with their own transpose;
the small product goes to the driver, whose eigenvectors make the whitening
matrix. A second block product projects all rows on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.tables import numbered
from tonearm.sinks.tables import settled

STEPS = 256
# Numbers in a block of the matrix, and blocks that a task multiplies.
BLOCK_CELLS = 1 << 19
TASK_BLOCKS = 16

_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def whole_steps(vector: Column) -> Column:
    """The entries as whole numbers of 1 / ``STEPS``, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(STEPS)) * c))


def block_matrix(rows: DataFrame, centre: np.ndarray, n_rows: int) -> BlockMatrix:
    """The rows (row, x) less ``centre``; missing rows are zeros."""
    vector = F.zip_with("x", F.lit(centre.tolist()), lambda x, c: x.cast("double") - c)
    table = MLUtils.convertVectorColumnsFromML(
        rows.select(F.col("row").alias("index"), array_to_vector(vector).alias("vector")), "vector")
    width = len(centre)
    return IndexedRowMatrix(table, n_rows, width).toBlockMatrix(max(1, BLOCK_CELLS // width), width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself.

    The product is one block, and a plain ``multiply`` would send all rows to
    the task that makes it. Spark's method can share the rows out among tasks
    and add up their products; from Python it is only reached through the
    wrapped object.
    """
    matrix.persist(StorageLevel.MEMORY_AND_DISK)  # both sides and the blocks' places read it
    tasks = -(-matrix.numRowBlocks // TASK_BLOCKS)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above 0, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * max(values[-1], 0)]
    return values[order], vectors[:, order]


def squared_deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row the sum of (n * x - sums) ** 2, exact; None beyond 64 bits."""
    reach = n * int(np.abs(x.astype(np.float64)).max(initial=0)) + max(map(abs, sums))
    if reach ** 2 * x.shape[1] >= 1 << 62:
        x, sums = x.astype(object), np.array(sums, object)
    found = ((n * x - sums) ** 2).sum(axis=1).tolist()
    return [value if value < 1 << 63 else None for value in found]


def _deviations(n: int, sums: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, len(sums))
            found = pa.array(squared_deviations(x, n, sums), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=["row", "id", "deviation"])

    return run


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Components are the axes of most variance, numbered from 1. ``whitened`` is
    the centred vector's place on the axis over its standard deviation,
    ``explained`` the axis's share of all variance, ``n`` the number of distinct
    vectors, ``deviation`` the squared distance of ``n`` times the vector from
    their sum (null beyond 64 bits), and ``identity_error`` the largest fault in
    the whitened vectors' covariance.

    Vectors are left out that are null or empty, hold null or non-finite numbers
    or some too large for 64 bits, or differ in length from most others. Axes
    without variance are left out too, so equal vectors and an empty table give
    no rows. Rows may share an id or have none; other columns are ignored.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                           F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float(1 << 63) / STEPS))
    rows = numbered(named.where(sound & (F.size("vector") > 0))
                         .select("id", whole_steps(F.col("vector")).alias("x")), "row", "whole-vectors")
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = spark.createDataFrame([], _SCHEMA).withColumnRenamed("vec_id", id_col)
    if widths is None:
        return empty
    width, n_rows = widths["width"], rows.count()
    rows = rows.where(F.size("x") == width)
    fit = settled(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    n = fit.count()
    sums = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(20,0)")).alias("sum")).orderBy("at").collect()  # one for each dimension
    sums = [int(r["sum"]) for r in sums]
    centre = np.array([s / n for s in sums])

    covariance = scatter(block_matrix(fit, centre, n_rows)) / n
    values, axes = principal_axes(covariance, components)
    if not len(values):
        return empty
    turn = axes / np.sqrt(values)
    turn_blocks = spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*turn.shape, turn.ravel(order="F").tolist()))], 1)
    projected = (block_matrix(rows, centre, n_rows)
                 .multiply(BlockMatrix(turn_blocks, *turn.shape)).toIndexedRowMatrix().rows)
    whitened = settled(spark.createDataFrame(
        projected.map(lambda r: (int(r.index), r.vector.toArray().tolist())),
        "row long, whitened array<double>"), "whitened-vectors")

    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    faults = whitened.join(fit.select("row"), "row", "left_semi").agg(*(
        F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    fault = max(abs(found - (i == j)) for found, (i, j) in zip(faults, pairs))
    shares = F.lit((values / math.fsum(np.diag(covariance))).tolist())
    told = rows.select("row", "id", "x").mapInArrow(_deviations(n, sums), "row long, id long, deviation long")
    placed = told.join(whitened, "row").select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                         F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         F.get(shares, F.col("at")).alias("explained"), F.lit(fault).alias("identity_error"))
