"""Near-duplicate documents: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; documents joined by links, directly or over others, form a group.

1. Each document's shingles are hashed into ``GROUPS`` groups, and the number
   of shingles in each group makes it a point. The overlap of two sets is at
   most the sum over the groups of the smaller count. Documents with the same
   shingle set are one point from here on.
2. Points meet in cells. Sets of up to ``SMALL_SET`` shingles meet through their
   rarest ones: if two sets are alike enough to link, they share one of the few
   shingles that a set can spare and still link, plus one, in any order common
   to all. So a passage that stands in many texts brings none of them together.
   The order puts the most common shingles last.
   For larger sets, the hash space is cut into ``BANDS`` bands of ``ROWS`` bins,
   and a point's key for a band is made of the smallest shingle hash in each of
   its bins. A band agrees with a chance of at least similarity ** ROWS, so that
   at 0.8 a link is missed less than once in 10**8 and at 0.85 less than once in
   10**11. Sets near the limit have both kinds of keys.
3. A point is first compared with one other only: the smallest number that it
   shares most of its cells with. This joins large families of copies at a cost
   that grows with their size, not its square. From here on, cells and pairs
   within one group are left out.
4. Each cell is packed into an R-tree of its points. Pairs of boxes, then of
   points, whose bound on the overlap is too low for a link are dropped.
   Cells over ``CELL_ROWS`` points are cut into blocks, and pairs of blocks are
   cells of their own, so no task holds an unbounded group. Blocks of the
   cell's largest group are not paired with each other.
5. Surviving pairs are verified on the whole texts. At first each point is
   only paired with its cell's best-connected survivor. Then all surviving
   pairs between points that are still in different groups are verified, so no
   link between groups is lost.

A tree over the whole corpus can't prune on its own: two unrelated documents
differ by a little in every group, so the boxes overlap everywhere. The cells
keep the number of points that a tree compares small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.shingles import mixed, shingle_set
from tonearm.operators.components import connected_components
from tonearm.operators.joins import lookup_join
from tonearm.sinks.tables import settled

GROUPS = 128
BANDS = 28
ROWS = 3
CELL_ROWS = 4096
LEAF_ROWS = 16
SMALL_SET = 256
# Shingles whose number of sets is known; the others count as rare. A task
# reports those that it finds ``COMMON_SETS`` times among ``COUNT_STEP`` shingles.
COMMON_SHINGLES = 1 << 20
COMMON_SETS = 4
COUNT_STEP = 1 << 22
# Point pairs compared at once in a task.
PAIR_STEP = 1 << 17

_POINTS = "row_id long, text_key long, n long, set_hi long, set_lo long, counts binary, keys array<long>, shingles array<long>"
_PAIRS = "a long, b long, left_over boolean"


def least_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap that links two sets with these sizes together."""
    return -(-percent * sizes // (100 + percent))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key for each band that holds a shingle; ``hashes`` are sorted."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BANDS * ROWS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    least = np.zeros(BANDS * ROWS, dtype=np.uint64)
    least[bins[first]] = hashes[first]
    least = least.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mixed(key + least[:, i])
    return key[least.any(axis=1)]


def spare_shingles(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's rarest shingles must be looked up to meet every set it links with."""
    return sizes + 1 + -percent * sizes // 100


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(
        np.concatenate([np.zeros(0, np.int64), *(part.view(np.int64) for part in parts)])))


def _points(width: int, percent: int):
    """Arrow batches of (row_id, text_key, text) to batches of ``_POINTS``.

    Small sets come with their shingles, others with the keys of their bands.
    """
    none = np.zeros(0, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, counts, keys, small = [], [], [], [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                high.append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
                low.append(int(mixed(shingles).sum().view(np.int64)) if len(shingles) else 0)
                counts.append(np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64),
                                          minlength=GROUPS).astype("<i4").tobytes())
                keys.append(band_keys(shingles) if 100 * len(shingles) > percent * SMALL_SET else none)
                small.append(shingles if len(shingles) <= SMALL_SET else none)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(counts, pa.binary()), _lists(keys), _lists(small)],
                names=["row_id", "text_key", "n", "set_hi", "set_lo", "counts", "keys", "shingles"])

    return run


def _often_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of shingle lists to (shingle, sets) for those seen ``COMMON_SETS`` times."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        shingle, sets = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
        often = sets >= COMMON_SETS
        return pa.RecordBatch.from_arrays([pa.array(shingle[often]), pa.array(sets[often].astype(np.int64))],
                                          names=["shingle", "sets"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy())
        size += len(held[-1])
        if size >= COUNT_STEP:
            yield counted(held)
            held, size = [], 0
    yield counted(held)


def _rarest(common: np.ndarray, sets: np.ndarray, percent: int):
    """Batches of (id, shingles) to (id, keys); ``common`` shingles are sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column(1).flatten().to_numpy()
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            held = np.zeros(len(shingles), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                held = np.where(common[at] == shingles, sets[at], 0)
            order = np.lexsort((shingles, held, row))
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < spare_shingles(sizes, percent)[row]]
            ends = np.searchsorted(row[chosen], np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[chosen]))],
                names=["id", "keys"])

    return run


def rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """(id, keys) with the rarest shingles of each of ``sets`` (id, shingles)."""
    often = (sets.select("shingles").mapInArrow(_often_seen, "shingle long, sets long")
                 .groupBy("shingle").agg(F.sum("sets").alias("sets"))
                 .orderBy(F.desc("sets"), "shingle").limit(COMMON_SHINGLES).toArrow().sort_by("shingle"))
    common, held = (often[c].to_numpy() for c in ("shingle", "sets"))
    return sets.mapInArrow(_rarest(common, held, percent), "id long, keys array<long>")


def tree_pairs(points: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``points`` whose bound on the overlap allows a link.

    The points are packed into the leaves of an R-tree by size, then by their
    largest coordinates; levels of boxes are joined from the root down.
    """
    sizes = points.sum(axis=1)
    order = np.lexsort((points.argmax(axis=1), sizes))
    levels = [(points[order], points[order], sizes[order])]  # least, most, least size
    while len(levels[-1][2]) > LEAF_ROWS:
        low, high, size = levels[-1]
        cuts = np.arange(0, len(size), LEAF_ROWS)
        levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                       np.minimum.reduceat(size, cuts)))
    top = len(levels[-1][2])
    a, b = (x.astype(np.int64) for x in np.triu_indices(top))
    for depth in range(len(levels) - 1, -1, -1):
        _, high, size = levels[depth]
        kept = []
        for at in range(0, len(a), PAIR_STEP):
            x, y = a[at:at + PAIR_STEP], b[at:at + PAIR_STEP]
            bound = np.minimum(high[x], high[y]).sum(axis=1)
            kept.append(bound >= least_overlap(size[x] + size[y], percent))
        keep = np.concatenate(kept) if kept else np.zeros(0, bool)
        a, b = a[keep], b[keep]
        if depth:
            below = len(levels[depth - 1][2])
            step = np.arange(LEAF_ROWS)
            a, b = ((a[:, None, None] * LEAF_ROWS + step[:, None]),
                    (b[:, None, None] * LEAF_ROWS + step[None, :]))
            a, b = (x.ravel() for x in np.broadcast_arrays(a, b))
            inside = (a <= b) & (b < below)
            a, b = a[inside], b[inside]
    apart = a != b
    return order[a[apart]], order[b[apart]]


def _small_pairs(cells: np.ndarray, points: np.ndarray, percent: int):
    """The same for many small cells at once; rows of a cell are adjacent."""
    sizes = points.sum(axis=1)
    found_a, found_b = [], []
    rows, step = np.arange(len(cells)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(cells)]
        rows = rows[cells[rows] == cells[rows + step]]
        for at in range(0, len(rows), PAIR_STEP):
            x = rows[at:at + PAIR_STEP]
            y = x + step
            keep = (np.minimum(points[x], points[y]).sum(axis=1)
                    >= least_overlap(sizes[x] + sizes[y], percent))
            found_a.append(x[keep])
            found_b.append(y[keep])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _best_partner(a: np.ndarray, b: np.ndarray, ids: np.ndarray):
    """For each row its partner with the most survivors (ties: smallest id);
    also whether the row has survivors besides."""
    degree = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    rows, partners = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((ids[partners], -degree[partners], rows))
    rows, partners = rows[order], partners[order]
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[first], partners[first], degree[rows[first]] > 1


def _cell_pairs(percent: int, every: bool):
    """Sorted batches of (cell, block, crossed, id, group, counts) to pairs.

    ``every``: all surviving pairs between different groups, else only each
    point's best partner.
    """

    def of_cells(cells, block, crossed, ids, group, points):
        starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
        lengths = np.diff(np.append(starts, len(cells)))
        number = np.repeat(np.arange(len(starts)), lengths)
        big = lengths > 4 * LEAF_ROWS
        small = np.flatnonzero(~big[number])
        a, b = _small_pairs(number[small], points[small], percent)
        pairs = [(small[a], small[b])]
        for start, length in zip(starts[big], lengths[big]):
            a, b = tree_pairs(points[start:start + length], percent)
            pairs.append((a + start, b + start))
        a, b = (np.concatenate(x) for x in zip(*pairs))
        keep = (group[a] != group[b]) & (~crossed[a] | (block[a] != block[b]))
        a, b = a[keep], b[keep]
        left_over = np.zeros(len(a), bool)
        if not every:
            a, b, left_over = _best_partner(a, b, ids)
        x, y = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
        return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(left_over)],
                                          names=["a", "b", "left_over"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.frombuffer(b"".join(batch.column(5).to_pylist()), "<i4").reshape(-1, GROUPS)
            now = [*(c.to_numpy(zero_copy_only=False) for c in batch.columns[:5]), points]
            if held:
                now = [np.concatenate(x) for x in zip(held, now)]
            last = np.searchsorted(now[0], now[0][-1])  # the last cell may go on
            if last:
                yield of_cells(*(x[:last] for x in now))
            held = [x[last:] for x in now]
        if held:
            yield of_cells(*held)

    return run


def _candidates(keyed: DataFrame, points: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs (a, b, left_over) of different groups from the cells; ``keyed``: key, id, group."""
    counts = keyed.groupBy("key", "group").agg(F.count("*").alias("rows"))
    sizes = counts.groupBy("key").agg(
        F.sum("rows").alias("key_rows"), F.max(F.struct("rows", "group")).alias("main"))
    sizes = sizes.where("key_rows > main.rows")  # cells of one group have no such pairs

    def n_blocks(rows):
        return F.ceil(rows / F.lit(CELL_ROWS)).cast("int")

    # In a large cell, the first blocks hold the smaller groups and meet all
    # blocks; those of the largest group only meet the first ones.
    whole = F.col("key_rows") <= CELL_ROWS
    in_main = ~whole & (F.col("group") == F.col("main.group"))
    rest = F.when(whole, 1).otherwise(n_blocks(F.col("key_rows") - F.col("main.rows")))
    both = F.when(whole, 1).otherwise(F.col("rest") + n_blocks(F.col("main.rows")))
    place = F.xxhash64("id")
    blocked = (keyed.join(sizes, "key").withColumn("rest", rest).withColumn("blocks", both)
                    .withColumn("block", F.when(in_main, F.col("rest") + F.pmod(
                        place, F.col("blocks") - F.col("rest"))).otherwise(
                        F.pmod(place, F.col("rest"))).cast("int"))
                    .withColumn("other", F.explode(F.sequence(
                        F.lit(0), F.when(in_main, F.col("rest")).otherwise(F.col("blocks")) - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    cells = (blocked.withColumn("cell", F.xxhash64("key", low, high))
                    .withColumn("crossed", low != high)
                    .join(points.select("id", "counts"), "id")
                    .select("cell", "block", "crossed", "id", "group", "counts"))
    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(_cell_pairs(percent, every), _PAIRS)


def _closest_hubs(keyed: DataFrame) -> DataFrame:
    """Pairs (a, b): each point and the smallest id of most of its cells.

    Points that share less than a quarter of their ``n_keys`` cells with it
    hardly ever link and are left to the trees.
    """
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"))
    shared = (keyed.join(hubs, "key").where("hub < id").groupBy("id", "hub")
                   .agg(F.count("*").alias("cells"), F.first("n_keys").alias("n_keys"))
                   .where("4 * cells >= n_keys"))
    best = F.max_by("hub", F.struct("cells", -F.col("hub")))
    return shared.groupBy("id").agg(best.alias("a")).select("a", F.col("id").alias("b"))


def _linked(width: int, percent: int):
    """Batches of (a, b, text_a, text_b) to the pairs that link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = []
            for i, pair in enumerate(zip(a, b)):
                sets = []
                for side, row in enumerate(pair):
                    if row not in known:
                        if len(known) > 512:
                            known.clear()
                        known[row] = shingle_set(batch.column(2 + side)[i].as_py(), width)
                    sets.append(known[row])
                size = len(sets[0]) + len(sets[1])
                union = len(np.unique(np.concatenate(sets)))
                keep.append(100 * (size - union) >= percent * union)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, rows: DataFrame, classes: DataFrame, width: int,
              percent: int) -> DataFrame:
    """The pairs whose texts link, on the whole texts."""
    needed = classes.select("id", "first.*").join(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    texts = settled(lookup_join(rows, needed, ["row_id", "text_key"])
                    .select("id", "text").dropDuplicates(["id"]), "shingle-texts")
    sides = [texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    both = pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _linked(width, percent), "a long, b long")


def groups_of_pairs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, group) with the smallest id reachable over ``links`` (a, b)."""
    spokes = links.select(F.col("a").alias("id"), F.col("b").alias("hub")).union(
        links.select(F.col("b"), F.col("b")))
    return connected_components(nodes, spokes, "id", "hub").withColumnRenamed("component", "group")


def _shared_ids(filled: DataFrame, classes: DataFrame, same: list[str]) -> DataFrame:
    """Pairs (a, b) that join the shingle sets of rows with one id."""
    sets = F.struct(*same)
    repeated = (filled.groupBy("row_id").agg(F.min(sets).alias("low"), F.max(sets).alias("high"))
                      .where("low <> high").select("row_id"))
    owned = settled(lookup_join(filled.select("row_id", *same), repeated, "row_id", "left_semi")
                    .distinct().join(classes.select(*same, "id"), same).select("row_id", "id"),
                    "shingle-shared-ids")
    hubs = owned.groupBy("row_id").agg(F.min("id").alias("a"))
    return lookup_join(owned, hubs, "row_id").where("a < id").select("a", F.col("id").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own id included. Two documents link when 100 * intersection is at least
    ``percent`` * union of their sets of ``width``-word shingles. A text with
    fewer words is one shingle; a null text, or one without words, has none and
    links with nothing. Ids are integers; rows that share an id count as one
    document, and rows without an id keep a null component. Other columns are
    ignored, whatever their names.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("row_id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    points = settled(rows.mapInArrow(_points(width, percent), _POINTS), "shingle-points")
    same = ["set_hi", "set_lo", "n"]
    filled = points.where("n > 0 AND row_id IS NOT NULL")
    # Each shingle set has a number of its own, as rows with one id may have several sets.
    classes = settled(filled.groupBy(*same).agg(F.min(F.struct("row_id", "text_key")).alias("first"))
                            .withColumn("id", F.monotonically_increasing_id()), "shingle-classes")
    chosen = (filled.join(classes.select(*same, "id", "first.*"), [*same, "row_id", "text_key"])
                    .dropDuplicates(["id"]))
    small = settled(chosen.where(F.size("shingles") > 0).select("id", "shingles"), "small-shingle-sets")
    keys = rare_keys(small, percent).union(chosen.where(F.size("keys") > 0).select("id", "keys"))
    keyed = keys.select("id", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("key_rows")).where("key_rows > 1")
    keyed = settled(keyed.join(shared.select("key"), "key"), "shingle-keys")
    nodes = classes.select("id")

    near = settled(_closest_hubs(keyed), "shingle-pairs")
    links = settled(_verified(near, rows, classes, width, percent)
                    .union(_shared_ids(filled, classes, same)), "shingle-links")
    groups = settled(groups_of_pairs(nodes, links), "shingle-groups")

    cells = keyed.select("key", "id").join(groups, "id")
    first = settled(_candidates(cells, chosen, percent, False)
                    .groupBy("a", "b").agg(F.max("left_over").alias("left_over")), "shingle-pairs")
    if first.limit(1).count():
        links = links.union(settled(_verified(first, rows, classes, width, percent), "shingle-links"))
        groups = settled(groups_of_pairs(nodes, links), "shingle-groups")

    open_ids = first.where("left_over").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    spread = keyed.select("key", "id").join(open_ids, "id", "left_semi").join(groups, "id")
    second = settled(_candidates(spread, chosen, percent, True).select("a", "b").distinct()
                     .join(first, ["a", "b"], "left_anti"), "shingle-pairs")
    if second.limit(1).count():
        more = _verified(second, rows, classes, width, percent)
        groups = settled(groups_of_pairs(nodes, links.union(more)), "shingle-groups")

    members = classes.join(groups, "id").select(*same, "group", "first.row_id")
    joined = (members.groupBy("group").agg(F.min("row_id").alias("component_id"), F.count("*").alias("sets"))
                     .where("sets > 1").select("group", "component_id"))
    labelled = lookup_join(members, joined, "group", "left").select(
        *same, F.coalesce("component_id", "row_id").alias("component_id"))
    return (points.join(labelled, same, "left")
                  .select(F.col("row_id").alias(id_col), F.col("n").alias("n_shingles"),
                          F.coalesce("component_id", "row_id").alias("component_id")))
