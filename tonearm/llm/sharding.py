"""Deal documents to shards on a consistent-hash ring with bounded loads.

The ring is cut into ``CELLS`` cells. Every shard stands on it at many places
(virtual nodes), and a document is hashed to a cell and belongs to the next
node clockwise. A shard takes no more rows than its share; what overflows
goes on clockwise to the next node whose shard has room. So the shards' row
counts differ by one at most, and when the number of shards changes, only a
limited part of the rows moves.

Only the number of rows in each cell reaches the driver, where the walk round
the ring turns it into runs of places in cells: a row's place in its cell then
gives its shard, and its slot there. All columns of the table move with it; to
leave texts where they are, pass ids and digests alone.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.llm.tables import row_hash, small_table, sortable

CELL_BITS = 14
CELLS = 1 << CELL_BITS
NODES_PER_SHARD = 128

_RUN = "cell int, first long, after long, shard int, slot long"


def ring_nodes(n_shards: int, per_shard: int = NODES_PER_SHARD) -> dict[int, int]:
    """Cell of each virtual node, with its shard. A shard's places do not
    depend on the number of shards, but for a taken cell, where the next free
    one serves."""
    if n_shards * per_shard > CELLS // 2:
        per_shard = max(1, CELLS // 2 // n_shards)
    nodes: dict[int, int] = {}
    for shard in range(n_shards):
        for i in range(per_shard):
            digest = blake2b(f"{shard}/{i}".encode(), digest_size=8).digest()
            cell = int.from_bytes(digest, "big") % CELLS
            while cell in nodes:
                cell = (cell + 1) % CELLS
            nodes[cell] = shard
    return nodes


def fill_ring(cell_rows: dict[int, int], n_shards: int) -> list[dict]:
    """Runs of rows of a cell that go to one shard, from its next free slots."""
    total = sum(cell_rows.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    filled = [0] * n_shards
    nodes = ring_nodes(n_shards)
    open_cells = sorted(c for c, s in nodes.items() if room[s])
    runs: list[dict] = []

    def place(cell: int, first: int) -> int:
        """Send the cell's rows from ``first`` to the next open node; returns the rest's start."""
        at = open_cells[bisect_left(open_cells, cell) % len(open_cells)]
        shard = nodes[at]
        after = min(cell_rows[cell], first + room[shard])
        runs.append({"cell": cell, "first": first, "after": after, "shard": shard,
                     "slot": filled[shard]})
        filled[shard] += after - first
        room[shard] -= after - first
        if not room[shard]:
            open_cells[:] = [c for c in open_cells if nodes[c] != shard]
        return after

    # At first every node takes the rows that belong to it; overflow walks on afterwards.
    homes = sorted(nodes)
    waiting = []
    for cell in sorted(cell_rows):
        first = 0
        if room[nodes[homes[bisect_left(homes, cell) % len(homes)]]]:
            first = place(cell, 0)
        if first < cell_rows[cell]:
            waiting.append((cell, first))
    for cell, first in waiting:
        while first < cell_rows[cell]:
            first = place(cell, first)
    return runs


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The columns replace ones with these names. Rows may share
    an id or have none; rows that are equal in every column can take each other's place. An
    empty table gives an empty one. ``n_shards`` is at most ``CELLS`` // 2.
    """
    if not 0 < n_shards <= CELLS // 2:
        raise ValueError(f"n_shards must be between 1 and {CELLS // 2}")
    place = row_hash(docs.drop("shard", "slot"), id_col)
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    counted = docs.groupBy(cell.alias("cell")).count().collect()  # CELLS rows at most
    runs = small_table(docs.sparkSession,
                       fill_ring({r["cell"]: r["count"] for r in counted}, n_shards), _RUN)
    named = docs.drop("shard", "slot")
    order = Window.partitionBy("_cell").orderBy("_place", *(f"`{c}`" for c in sortable(named)))
    ranked = (named.select("*", cell.alias("_cell"), place.alias("_place"))
                   .withColumn("_rank", F.row_number().over(order) - 1))
    at = F.broadcast(runs)  # CELLS rows and one more for each shard, at most
    fits = ((F.col("_cell") == at["cell"]) & (F.col("_rank") >= at["first"])
            & (F.col("_rank") < at["after"]))
    return ranked.join(at, fits).select(
        *(F.col(f"`{c}`") for c in named.columns), at["shard"],
        (at["slot"] + F.col("_rank") - at["first"]).cast("long").alias("slot"))
