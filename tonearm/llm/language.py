"""Language identification by a bidirectional gated recurrent network.

The network reads the bytes of a word in both directions and gives each
position a probability for every language; a text's probabilities are the mean
over the positions of all its words. It is trained in numpy, by backpropagation
through time, on a bounded sample of labelled texts. A word's result does not
depend on its neighbours, so a task computes it once for all places where the
word stands; whole texts are read.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labelled texts of each language that the network learns from.
SAMPLE_TEXTS = 250
HIDDEN = 16
# Longer runs without white space are read in pieces of up to this many bytes,
# which overlap by about a third, as the network needs a start to find its way.
MAX_BYTES = 24
OVERLAP = 8
MEMORY = 500_000

_BYTES = np.eye(256, dtype=np.float32)
_LETTER = regex.compile(r"\p{L}").search


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """Gives each byte of equally long words a probability for each language."""

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {"out": rng.normal(0, 0.1, (2 * hidden, len(labels))),
                        "out_bias": np.zeros(len(labels))}
        for way in ("on", "back"):
            # Update gate, reset gate and candidate side by side.
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, letters: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, in reading order."""
        h, u = self.hidden, self.weights[f"{way}_state"]
        fed = self.weights[f"{way}_in"]
        state = np.zeros((len(letters), h), np.float32)
        states = np.empty((letters.shape[1], len(letters), h), np.float32)
        for t in range(letters.shape[1]):
            given, recalled = fed[letters[:, t]], state @ u
            gates = _sigmoid(given[:, :2 * h] + recalled[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * recalled[:, 2 * h:])
            if keep is not None:
                keep.append((state, update, reset, new, recalled[:, 2 * h:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def _both(self, letters: np.ndarray, keep: dict | None = None) -> np.ndarray:
        on = self._run("on", letters, None if keep is None else keep.setdefault("on", []))
        back = self._run("back", letters[:, ::-1],
                         None if keep is None else keep.setdefault("back", []))
        return np.concatenate([on, back[::-1]], axis=2)

    def probabilities(self, letters: np.ndarray) -> np.ndarray:
        """(position, word, language) for words of one length."""
        scores = self._both(letters) @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, letters: np.ndarray, label: np.ndarray) -> tuple[float, dict]:
        """Mean loss over all positions, and its slope for every weight."""
        kept: dict = {}
        states = self._both(letters, kept)
        scores = states @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        share = scores / scores.sum(axis=2, keepdims=True)
        word = np.arange(len(label))
        loss = -float(np.log(share[:, word, label] + 1e-12).mean())
        share[:, word, label] -= 1
        wrong = share / (share.shape[0] * share.shape[1])
        slopes = {"out": np.einsum("tnh,tnc->hc", states, wrong), "out_bias": wrong.sum(axis=(0, 1))}
        felt, h = wrong @ self.weights["out"].T, self.hidden
        for way, read, slope in (("on", letters, felt[:, :, :h]),
                                 ("back", letters[:, ::-1], felt[::-1, :, h:])):
            u = self.weights[f"{way}_state"]
            into, over = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(u)
            later = np.zeros((len(letters), h), np.float32)
            for t in range(letters.shape[1] - 1, -1, -1):
                before, update, reset, new, recalled = kept[way][t]
                later = later + slope[t]
                d_new = later * (1 - update) * (1 - new ** 2)
                d_update = later * (before - new) * update * (1 - update)
                d_reset = d_new * recalled * reset * (1 - reset)
                into += _BYTES[read[:, t]].T @ np.concatenate([d_update, d_reset, d_new], axis=1)
                back = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                over += before.T @ back
                later = later * update + back @ u.T
            slopes[f"{way}_in"], slopes[f"{way}_state"] = into, over
        return loss, slopes


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of the same length, and their bytes as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        data = np.frombuffer(b"".join([words[i] for i in at]), np.uint8)
        yield at, data.reshape(len(at), length)


def _cut(word: bytes) -> list[bytes]:
    """The word in overlapping pieces that start and end between characters."""

    def between(at: int) -> int:
        while at < len(word) and word[at] & 0xC0 == 0x80:  # inside a character
            at -= 1
        return min(at, len(word))

    pieces, start = [], 0
    while start + MAX_BYTES < len(word):
        end = between(start + MAX_BYTES)
        pieces.append(word[start:end])
        start = between(end - OVERLAP)
    return [*pieces, word[start:]]


def split_words(text: str) -> list[bytes]:
    """A text's words with A-Z lower-cased, long ones in pieces."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if max(map(len, words), default=0) > MAX_BYTES:
        words = [piece for w in words for piece in (_cut(w) if len(w) > MAX_BYTES else (w,))]
    return words


def train(texts: list[str], labels: list[str], steps: int = 800, batch: int = 256,
          rate: float = 0.01, seed: int = 0) -> ByteTagger:
    """A network for the languages in ``labels``, each weighing the same."""
    tagger = ByteTagger(sorted(set(labels)))
    counts = {label: Counter() for label in tagger.labels}
    for text, label in zip(texts, labels):
        counts[label].update(split_words(text))
    totals = {label: max(1, counts[label].total()) for label in tagger.labels}
    examples = [(word, i, n / totals[label])
                for i, label in enumerate(tagger.labels) for word, n in sorted(counts[label].items())]
    if not examples or len(tagger.labels) < 2:
        return tagger
    number = np.array([i for _, i, _ in examples])
    groups = list(_by_length([word for word, _, _ in examples]))
    weight = np.array([w for _, _, w in examples])
    # Long words have more positions and are read more often.
    chance = np.array([weight[at].sum() * data.shape[1] for at, data in groups])
    within = [np.cumsum(weight[at]) / weight[at].sum() for at, _ in groups]
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    second = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step, g in enumerate(rng.choice(len(groups), steps, p=chance / chance.sum()), 1):
        at, data = groups[g]
        rows = np.minimum(np.searchsorted(within[g], rng.random(batch)), len(at) - 1)
        _, slopes = tagger.gradients(data[rows], number[at[rows]])
        pace = rate * min(1.0, 3 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope ** 2 - second[name])
            move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            tagger.weights[name] -= (pace * move).astype(np.float32)
    return tagger


class Reader:
    """Pools the network's results over texts, remembering words."""

    def __init__(self, tagger: ByteTagger) -> None:
        self.tagger = tagger
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        # For each word, the sums over its positions and their number.
        self.sums = np.zeros((0, len(self.tagger.labels) + 1), np.float32)

    def read(self, texts: list[str]) -> np.ndarray:
        """Probabilities of each text's languages; zeros for one without words."""
        if len(self.numbers) > MEMORY:
            self.forget()
        numbers, known, found = self.numbers, len(self.numbers), []
        for text in texts:
            found.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in split_words(text)),
                                     np.int64))
        new = list(numbers)[known:]
        sums = np.zeros((len(new), self.sums.shape[1]), np.float32)
        for at, data in _by_length(new):
            for i in range(0, len(at), 4096):
                sums[at[i:i + 4096], :-1] = self.tagger.probabilities(data[i:i + 4096]).sum(axis=0)
            sums[at, -1] = data.shape[1]
        self.sums = np.concatenate([self.sums, sums])
        pooled = np.array([self.sums[words].sum(axis=0, dtype=np.float64) for words in found])
        pooled = pooled.reshape(len(texts), -1)
        return pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)


@lru_cache(maxsize=1)
def _reader(tagger: bytes) -> Reader:
    return Reader(pickle.loads(tagger))


def sample_texts(docs: DataFrame, text_col: str, label_col: str) -> tuple[list[str], list[str]]:
    """``SAMPLE_TEXTS`` distinct whole texts of each label, picked by hash."""
    labelled = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").alias("label")
                           ).where("text IS NOT NULL AND label IS NOT NULL")
    order = Window.partitionBy("label").orderBy("hash")
    picked = (labelled.select("label", F.xxhash64("text").alias("hash")).distinct()
                      .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS))
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    rows = (hashed.join(F.broadcast(picked), ["label", "hash"])  # SAMPLE_TEXTS for each label
                  .groupBy("label", "hash").agg(F.first("text").alias("t"))
                  .orderBy("label", "hash").collect())
    return [r["t"] for r in rows], [r["label"] for r in rows]


def identify_languages(docs: DataFrame, learn: Column, text_col: str = "text",
                       label_col: str = "lang", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its columns ``keep``, or all) with ``lang_pred`` and ``score``.

    The network learns from the rows where ``learn`` is true and the label is
    not null; predictions use the text alone. ``score`` is the predicted
    language's probability. Texts that are null or without a letter, and all
    texts if there is nothing to learn from, get ``und`` and 0. The two columns
    replace ones with these names.
    """
    texts, labels = sample_texts(docs.where(learn), text_col, label_col)
    model = pickle.dumps(train(texts, labels)) if texts else None
    rest = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    frame = docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{text_col}`").alias("\0text"))
    out = frame.drop("\0text").limit(0).select("*", F.lit("").alias("lang_pred"),
                                               F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            found, score = ["und"] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if _LETTER(t)] if model else []
            reader = _reader(model) if model else None
            for at in range(0, len(lettered), 2000):
                rows = lettered[at:at + 2000]
                shares = reader.read([texts[i] for i in rows])
                for i, best, share in zip(rows, shares.argmax(axis=1), shares.max(axis=1)):
                    found[i], score[i] = reader.tagger.labels[best], min(1.0, share)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found), pa.array(score)],
                                             names=[*rest, "lang_pred", "score"])

    return frame.mapInArrow(run, out.schema)
