"""Pack token sequences of documents into as few windows as possible.

Documents longer than a window are cut into pieces; a piece that fills a window
needs no packing. The others are dealt to tasks, which pack them largest first,
each into the window with the least room that still takes it. Windows with
hardly any room left are finished. The rest become items themselves: they are
dealt to fewer tasks and packed again, until one task holds all that is left or
a round joins next to nothing. By then every task has seen all sizes of items
and found no room for them, so further rounds would not either.

A window is named by its first piece, so what a round hands on is a table of
items that moved: from which window to which, and how far in.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonearm.llm.tables import numbered
from tonearm.sinks.tables import settled

# Items that one task packs, about.
TASK_ITEMS = 100_000
# A window with less room than this many tokens is finished.
CLOSED_ROOM = 4
# Rounds end when fewer than one window in this many is saved.
LEAST_SAVING = 1000
# Words, and runs of letters, whose tokens a task remembers, and words and texts encoded at once.
MEMORY = 500_000
WORD_STEP = 10_000
TEXT_STEP = 256


# The runs that the tokenizer keeps apart in a lower-case ASCII word.
ASCII_RUN = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers.

    ASCII white space always parts tokens, so a text's ids are those of its
    words put together, and a word is only encoded once. Most words are plain
    ASCII; their runs of letters are looked up in the tokenizer's model, and only
    the others take the way through all of its steps. Names of special tokens in
    a text are ordinary text.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _run(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            ids = self.runs[run] = np.array([t.id for t in self.model.tokenize(run)], "<u4").tobytes()
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        for known in (self.words, self.runs):
            if len(known) > MEMORY:
                known.clear()
        parted = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
        others = []
        for word in set().union(*parted) - self.words.keys():
            text = word.decode("utf-8", "replace")
            if text.isascii() and text.isprintable():
                self.words[word] = b"".join(map(self._run, ASCII_RUN.findall(text.lower())))
            else:
                others.append((word, text))
        for at in range(0, len(others), WORD_STEP):
            words, plain = zip(*others[at:at + WORD_STEP])
            found = self.tokenizer.encode_batch_fast(list(plain), add_special_tokens=False)
            self.words.update(zip(words, (np.array(e.ids, "<u4").tobytes() for e in found)))
        return [b"".join(map(self.words.__getitem__, words)) for words in parted]


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def _pieces(vocabulary: str, window: int, end: int):
    """Batches of (id, text) to the pieces of each text and the id ``end``."""
    after = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(vocabulary)
        for batch in batches:
            rows = []
            for first in range(0, batch.num_rows, TEXT_STEP):
                texts = batch.column(1).slice(first, TEXT_STEP).to_pylist()
                for row, ids in enumerate(tokens.encode(texts), first):
                    ids += after
                    for piece, at in enumerate(range(0, len(ids), 4 * window)):
                        part = ids[at:at + 4 * window]
                        rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, *columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the first item of its window, and its place there.

    The largest items come first, and each goes to the window with the least
    room that takes it. Bit r of ``rooms`` tells whether a window has room r.
    """
    first, place = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    opened: list[list[int]] = [[] for _ in range(window + 1)]
    rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_item = opened[room].pop()
            if not opened[room]:
                rooms ^= 1 << room
            first[item], place[item] = bin_item, window - room
        else:
            room, bin_item = window, item
        room -= size
        if room:
            opened[room].append(bin_item)
            rooms |= 1 << room
    return first, place


def _pack(window: int):
    """Items (item, size) of one task to (item, sequence, shift, filled)."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        items, sizes = table["item"].to_numpy(), table["size"].to_numpy()
        first, place = best_fit(sizes, window)
        filled = np.bincount(first, weights=sizes, minlength=len(items)).astype(np.int64)
        return pa.table({"item": items, "sequence": items[first], "shift": place, "filled": filled[first]})

    return run


def packed(items: DataFrame, window: int) -> DataFrame:
    """(item, sequence, shift) for each of ``items`` (item, size), all smaller than ``window``.

    ``sequence`` is the first item of the item's window and ``shift`` its place there.
    """
    open_items, n_open = items, items.count()
    moves: list[DataFrame] = []
    while n_open:
        tasks = -(-n_open // TASK_ITEMS)
        task = F.pmod(F.xxhash64("item", F.lit(len(moves))), F.lit(tasks))
        moves.append(settled(open_items.groupBy(task.alias("task")).applyInArrow(
            _pack(window), "item long, sequence long, shift long, filled long"), "packed-items"))
        windows = moves[-1].where("item = sequence")
        n_windows = windows.count()
        if tasks == 1 or n_open - n_windows < n_open / LEAST_SAVING:
            break
        open_items = windows.where(F.col("filled") <= window - CLOSED_ROOM).select(
            "item", F.col("filled").alias("size"))
        n_open = open_items.count()
    placed = moves[0].select("item", "sequence", "shift") if moves else \
        items.select("item", F.col("item").alias("sequence"), F.lit(0).cast("long").alias("shift"))
    for later in moves[1:]:
        moved = later.select(F.col("item").alias("sequence"), F.col("sequence").alias("_to"),
                             F.col("shift").alias("_by"))
        placed = placed.join(moved, "sequence", "left").select(
            "item", F.coalesce("_to", "sequence").alias("sequence"),
            (F.col("shift") + F.coalesce("_by", F.lit(0))).alias("shift"))
    return placed


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 2048, end: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` of its token ids, ``sequence_id`` and ``offset``, its place in
    that sequence. ``vocabulary`` is the text of a tokenizer file; ``end`` is the
    id that closes each document. Documents of up to ``window`` tokens stay
    whole. A null text counts as an empty one, which is just ``end``. Rows may
    share an id or have none. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    pieces = numbered(texts.mapInArrow(
        _pieces(vocabulary, window, end), f"id {kind}, piece int, start long, length long, ids_crc32 long"),
        "item", "document-pieces")
    pieces = settled(pieces, "numbered-pieces")
    short = pieces.where(F.col("length") < window).select("item", F.col("length").alias("size"))
    return pieces.join(packed(short, window), "item", "left").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        F.coalesce("sequence", "item").alias("sequence_id"), F.coalesce("shift", F.lit(0)).alias("offset"))
