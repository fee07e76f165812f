"""Scores the quality of texts with a small network over pooled word vectors.

Random indexing gives every word a sparse random vector and adds to a word
the vectors of its neighbours in a training sample, so words used alike get
alike vectors.  A document is the mean of its word vectors.  The mean of the
random vectors themselves is long only when a text repeats few words.  A
two-layer network turns these into a score, and a temperature fitted on texts
kept apart makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.llm.texts import map_texts, slices

WORDS = 1 << 15
WIDTH = 32
HIDDEN = 16
#: Kinds of byte: 0 blank, 1 letter, digit or part of a longer character, 2 other signs.
KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
UPPER = np.array([65 <= b <= 90 for b in range(256)])
#: Odd factors by place in a word, used again after 64 bytes.
PLACES = np.random.default_rng(1).integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def random_vectors() -> np.ndarray:
    """The sparse random vector of every word number: four entries of +1 or -1."""
    rng = np.random.default_rng(2)
    vectors = np.zeros((WORDS, WIDTH), np.float32)
    places = rng.permuted(np.tile(np.arange(WIDTH), (WORDS, 1)), axis=1)[:, :4]
    np.put_along_axis(vectors, places, rng.choice(np.array([-0.5, 0.5], np.float32), (WORDS, 4)), 1)
    return vectors


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word numbers of all texts, where each text's words end, and surface rates per text.

    Words are runs of letters and digits or of other signs.
    """
    framed = [t.encode() + b" " for t in texts]
    raw = np.frombuffer(b"".join(framed), np.uint8)
    kind = KIND[raw]
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(0), append=np.uint8(0)))
    edge = edge[edge < len(raw)]
    starts = edge[kind[edge] > 0]
    text_ends = np.cumsum([0, *map(len, framed)])
    begins = text_ends[:-1]
    long = np.diff(text_ends)
    rates = np.stack([np.add.reduceat(x, begins, dtype=np.int64) / long for x in (UPPER[raw], kind == 2)] + [np.log(long)], 1)
    if not len(starts):
        return starts, np.zeros(len(texts) + 1, int), rates
    place = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    values = np.where(kind > 0, (raw + np.uint64(1)) * PLACES[place & 63], np.uint64(0))
    hashed = np.add.reduceat(values, starts) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(49)).astype(np.int64), np.searchsorted(starts, text_ends), rates


def neighbours(texts: list[str], index: np.ndarray) -> np.ndarray:
    """Per word number, the sum of the random vectors of the words up to two places away in the same text."""
    found, ends, _ = words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    places = np.nonzero(index)[1].reshape(WORDS, -1)
    total = np.zeros(WORDS * WIDTH)
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        left, right = found[:-gap][same], found[gap:][same]
        for a, b in ((left, right), (right, left)):
            for place in places.T:
                total += np.bincount(a * WIDTH + place[b], index[b, place[b]], WORDS * WIDTH)
    return total.reshape(WORDS, WIDTH)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The context vector of every word number over all rows of `text`, followed by its random vector."""
    names = [f"v{i}" for i in range(WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = random_vectors(), np.zeros((WORDS, WIDTH))
        for batch in batches:
            for part in slices(batch):
                total += neighbours(part["text"].to_pylist(), index)
        seen = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *map(pa.array, total[seen].T.copy())], ["word", *names])

    # The entries are multiples of one half, so their sums do not depend on the order.
    sums = texts.mapInArrow(run, ", ".join(["word int", *(f"{n} double" for n in names)])).groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    context = np.zeros((WORDS, WIDTH), np.float32)
    context[sums["word"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    return np.hstack([context, random_vectors()])


def features(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Pooled context vectors, the length of the pooled random vector, and surface rates."""
    found, ends, rates = words(texts)
    pooled = np.zeros((len(texts), 2 * WIDTH))
    for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
        if b > a:
            numbers, counts = np.unique(found[a:b], return_counts=True)
            pooled[i] = counts @ vectors[numbers] / (b - a)
    repeated = np.linalg.norm(pooled[:, WIDTH:], axis=1, keepdims=True)
    return np.hstack([pooled[:, :WIDTH], np.log(repeated + 0.01), rates])


@dataclass
class Scorer:
    """Word vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, vectors: np.ndarray, x: np.ndarray, labels: np.ndarray, steps: int = 400) -> Scorer:
        """`x` has the `features` of a text per row.  Every fifth text only sets the temperature."""
        blank = cls(vectors, np.zeros(0), np.ones(0), np.zeros((0, HIDDEN)), np.zeros(HIDDEN + 1))
        rng = np.random.default_rng(3)
        fitted, apart = (np.arange(len(x)) % 5 != 0), (np.arange(len(x)) % 5 == 0)
        blank.mean, blank.scale = x[fitted].mean(0), x[fitted].std(0) + 1e-6
        blank.inner = rng.normal(0, 0.2, (x.shape[1] + 1, HIDDEN))
        blank.outer = rng.normal(0, 0.2, HIDDEN + 1)
        x = np.hstack([(x - blank.mean) / blank.scale, np.ones((len(x), 1))])
        blank._descend(x[fitted], labels[fitted], steps)
        logits = blank._logits(x[apart])
        losses = {t: np.mean(np.logaddexp(0, -np.where(labels[apart] > 0, 1, -1) * logits / t)) for t in np.geomspace(0.25, 8, 41)}
        blank.temperature = float(min(losses, key=losses.get))
        return blank

    def _descend(self, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.02, decay: float = 1e-3) -> None:
        """Full-batch gradient steps with momentum and per-weight scaling."""
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.inner, self.outer)]
        for step in range(1, steps + 1):
            hidden = np.tanh(x @ self.inner)
            padded = np.hstack([hidden, np.ones((len(x), 1))])
            error = (1 / (1 + np.exp(-padded @ self.outer)) - y) / len(x)
            back = np.outer(error, self.outer[:-1]) * (1 - hidden**2)
            for w, g, (m, v) in zip((self.inner, self.outer), (x.T @ back, padded.T @ error), moments, strict=True):
                g = g + decay * w / 10
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.tanh(x @ self.inner), np.ones((len(x), 1))]) @ self.outer

    def predict(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for every text."""
        x = (features(texts, self.vectors) - self.mean) / self.scale
        return 1 / (1 + np.exp(-self._logits(np.hstack([x, np.ones((len(x), 1))])) / self.temperature))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> Scorer | float:
    """A scorer fitted to at most about `rows` labelled texts.

    The texts are read whole, inside Spark tasks; only word vectors and the features of each text are collected.
    With fewer than ten labelled texts, or one label only, it is the share of
    label 1 (one half without any), which then is every text's score.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
    rate = rows / max(known.count(), 1)
    chosen = known.where((F.xxhash64("_id", F.lit(11)) % 1_000_000 + 1_000_000) % 1_000_000 < rate * 1_000_000)
    text = F.coalesce(text_col, F.lit(""))
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select(F.struct("_id", F.xxhash64(text).alias("_hash"), "_label").alias("key"), text.alias("text"))
    vectors = word_vectors(found.select("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    learned = map_texts(found, lambda texts: [list(features(texts, shared.value))], "features array<double>", "key").collect()
    learned.sort(key=lambda r: r["doc_id"])
    y = np.array([r["doc_id"]["_label"] for r in learned], float)
    if len(y) < 10 or y.min() == y.max():
        return float(y.mean()) if len(y) else 0.5
    return Scorer.fit(vectors, np.array([r["features"] for r in learned]), y)


def score(docs: DataFrame, model: Scorer | float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, score (0 to 1) and predicted (1 from a score of one half).

    Null texts are scored as empty ones.  Every row gives one row, so repeated
    rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: list[str]) -> list:
        model = shared.value
        scores = np.full(len(texts), model) if isinstance(model, float) else model.predict(texts)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_texts(docs, work, "score double, predicted int", id_col, text_col)
