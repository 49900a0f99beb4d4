"""Word shingles of a text as 64-bit hashes, computed with numpy.

Words are runs of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), with A-Z
lower-cased. A word's hash is a polynomial over its bytes modulo 2**64, read
off one running sum over the text, so the cost does not depend on the number
of words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Texts are hashed in pieces of about this many bytes, cut between words.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3],
                    dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes spread evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, _INVERSE):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def _pieces(text: bytes):
    start = 0
    while len(text) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order."""
    found = []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        letters = np.frombuffer(piece, dtype=np.uint8)
        inside = np.zeros(len(letters) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[letters]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        size = max(PIECE_BYTES, 1 << max(len(piece) - 1, 1).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(letters) + 1, dtype=np.uint64)
        np.cumsum((letters + np.uint64(1)) * powers[:len(letters)], out=sums[1:])
        found.append((sums[ends] - sums[starts]) * inverses[starts])
    return mixed(found[0] if len(found) == 1 else np.concatenate(found))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width_here = min(width, len(words))
    n = len(words) - width_here + 1
    total = np.full(n, width_here, dtype=np.uint64)
    for i in range(width_here):
        total += words[i:i + n] * (_FACTORS[i % len(_FACTORS)] + np.uint64(2 * i))
    return np.unique(mixed(total))
