"""Byte-level BPE encoding and decoding with a bucketed rank queue.

A text is split into pre-tokens, and in each of them the pair of neighbours
with the lowest merge rank is joined again and again. The pairs of all
pre-tokens of a batch wait in one queue: a bucket for each rank holds their
positions in a linked list, and a hierarchical bitmap of the filled buckets
gives the lowest one by finding its first set bit. Entries whose pair has
changed since are stale and skipped. So the work grows with the number of
merges, not with the square of a pre-token's length, and numpy joins all pairs
of a bucket in one go.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Distinct pre-tokens that a Python worker remembers between batches.
MEMORY = 500_000
# Characters of text whose pre-tokens are encoded together.
STEP_CHARS = 1 << 25

_NONE = 0xFFFFFF


class RankQueue:
    """Positions by rank; ``pop`` gives the lowest rank and its positions."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top = 0
        self.leaves: dict[int, int] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                high = rank >> 8
                self.leaves[high] = self.leaves.get(high, 0) | 1 << (rank & 255)
                self.top |= 1 << high
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray] | None:
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        leaf = self.leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        self.leaves[high] = leaf & leaf - 1
        if not self.leaves[high]:
            self.top &= self.top - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class Vocabulary:
    """Token bytes by rank, and the rank that any two tokens join to."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        joined = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    joined[left << 24 | right] = rank
        self.keys = np.array([*sorted(joined), 1 << 62], dtype=np.int64)
        self.joins = np.array([*(joined[k] for k in self.keys[:-1].tolist()), _NONE])
        # Tokens that can join to an earlier rank than their own: their pairs
        # must be merged one at a time in each pre-token.
        self.early = {t for key, rank in joined.items() for t in (key >> 24, key & _NONE) if rank < t}

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 24 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.joins[at], _NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' tokens in one array, and the number of each piece's."""
        whole = [self.ranks.get(p) for p in pieces]
        rest = [p for p, rank in zip(pieces, whole) if rank is None]
        letters = np.frombuffer(b"".join(rest), dtype=np.uint8)
        lengths = np.fromiter(map(len, rest), np.int64, len(rest))
        piece = np.repeat(np.arange(len(rest)), lengths)
        token = self._merged(self.bytes[letters], piece)
        left = np.flatnonzero(token >= 0)
        counts = np.ones(len(pieces), dtype=np.int64)
        split = np.fromiter((rank is None for rank in whole), bool, len(pieces))
        counts[split] = np.bincount(piece[left], minlength=len(rest))
        out = np.empty(counts.sum(), dtype=np.uint32)
        from_rest = np.repeat(split, counts)
        out[from_rest] = token[left]
        out[~from_rest] = [rank for rank in whole if rank is not None]
        return out, counts

    def _merged(self, token: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Tokens after all merges, at their first byte; -1 elsewhere."""
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        last = np.flatnonzero(np.diff(piece, append=-1))
        after[last] = n  # stands for "none"
        before[(last + 1)[:-1]] = n
        before[:1] = n
        token, before = np.append(token, 0), np.append(before, 0)
        waiting = np.full(n + 1, _NONE)
        queue = RankQueue()

        def look_up(at: np.ndarray) -> None:
            following = after[at]
            rank = np.where(following < n, self.join(token[at], token[following]), _NONE)
            waiting[at] = rank
            found = rank < _NONE
            queue.push(rank[found], at[found])

        look_up(np.arange(n))
        after = np.append(after, n)
        while (lowest := queue.pop()) is not None:
            rank, at = lowest
            at = np.sort(at[waiting[at] == rank])
            if len(at) > 1:
                at = at[np.diff(at, prepend=-1) > 0]
                if rank in self.early:
                    first = np.diff(piece[at], prepend=-1) > 0
                else:  # of overlapping pairs take every other one, from the left
                    place = np.arange(len(at))
                    chained = np.append(False, after[at[:-1]] == at[1:])
                    start = np.maximum.accumulate(np.where(chained, 0, place))
                    first = (place - start) % 2 == 0
                if not first.all():
                    rest, at = at[~first], at[first]
                    queue.push(np.full(len(rest), rank), rest)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone], waiting[gone] = rank, -1, _NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            look_up(np.concatenate([at, left[left < n]]))
        return token[:n]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class Encoder:
    """Encodes texts, keeping the tokens of pre-tokens seen before."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self.vocabulary = vocabulary(rank_file)
        self.split = regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.tokens = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        if len(self.numbers) > MEMORY:
            self.forget()
        numbers, known, number = self.numbers, len(self.numbers), []
        for text in texts:
            number.append(np.fromiter((numbers.setdefault(p, len(numbers)) for p in self.split(text)),
                                      np.int32))
        new = [p.encode("utf-8", "surrogatepass") for p in list(numbers)[known:]]
        tokens, counts = self.vocabulary.encode(new)
        self.tokens = np.concatenate([self.tokens, tokens])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        for pieces in number:
            start = self.starts[pieces]
            length = self.starts[pieces + 1] - start
            ends = np.cumsum(length)
            total = int(ends[-1]) if len(ends) else 0
            yield self.tokens[np.arange(total) + np.repeat(start - ends + length, length)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def _in_steps(texts: list[str]) -> Iterator[list[str]]:
    step, chars = [], 0
    for text in texts:
        step.append(text)
        chars += len(text)
        if chars > STEP_CHARS:
            yield step
            step, chars = [], 0
    if step:
        yield step


def map_tokens(docs: DataFrame, text_col: str, rank_file: bytes, result: Callable, schema: str,
               keep: list[str] | None = None, pattern: str = PATTERN) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with columns made of each text's ids.

    ``result(encoder, ids)`` gives a tuple with the values of the columns in
    ``schema``, which replace columns with these names. A null text is encoded
    as an empty one, which has no tokens.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    rest = [c for c in (docs.columns if keep is None else keep) if c not in names]
    frame = docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{text_col}`").alias("\0text"))
    full = frame.drop("\0text").limit(0)
    for part in schema.split(", "):
        name, kind = part.split()
        full = full.withColumn(name, F.lit(None).cast(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file, pattern)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            rows = [result(encoder, ids) for step in _in_steps(texts) for ids in encoder.encode(step)]
            made = [pa.array(column) for column in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*rest, *names])

    return frame.mapInArrow(run, full.schema)


def encoded(docs: DataFrame, rank_file: bytes, text_col: str = "text",
            ids_col: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with the text's token ids in ``ids_col``."""
    return map_tokens(docs, text_col, rank_file, lambda _, ids: (ids.astype(np.int32),),
                      f"{ids_col} array<int>", keep)
