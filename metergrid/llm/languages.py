"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a classifier over byte
trigrams tells the languages with a one from those with a zero.  A text gets
the language whose codeword disagrees least with the classifiers, where
confident and reliable classifiers weigh more; a few wrong bits do not change
the nearest codeword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.llm.samples import even_sample
from metergrid.llm.texts import map_texts, slices

BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Languages with at most this many labels get every possible bit, others random ones.
FULL_CODE = 5
#: Letters as they are seen by the classifiers: lower case, and a space for ASCII signs and digits.
SEEN = np.array([b | 32 if 65 <= (b & ~32) <= 90 else b if b >= 128 else 32 for b in range(256)], np.uint32)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 per language; all rows differ in as many places as can be had."""
    if languages <= FULL_CODE:
        splits = [s for n in range(1, languages) for s in combinations(range(1, languages), n)]
        code = -np.ones((languages, len(splits)))
        for bit, ones in enumerate(splits):
            code[list(ones), bit] = 1
        return code
    rng = np.random.default_rng(seed)
    tries = [rng.choice([-1.0, 1.0], (languages, 15 + int(5 * np.log2(languages)))) for _ in range(200)]
    usable = [c for c in tries if (np.abs(c.sum(0)) < languages).all()]
    return max(usable, key=lambda c: np.min([np.sum(a != b) for a, b in combinations(c, 2)]))


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts, and the first and last position of each text in turn."""
    framed = [b" " + t.encode() + b"  " for t in texts]
    seen = SEEN[np.frombuffer(b"".join(framed) + b"  ", np.uint8)]
    hashed = ((seen[:-2] << 16 | seen[1:-1] << 8 | seen[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    ends = np.cumsum([0, *map(len, framed)])
    return hashed, np.stack([ends[:-1], ends[1:] - 2], 1).ravel()


@dataclass
class Identifier:
    """Bit classifiers and codewords of the learned languages."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    trust: np.ndarray
    sharpness: float = 6.0
    #: Texts whose best two languages are closer than this in probability are ambiguous.
    margin: float = 0.1

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> Identifier:
        """Bit classifiers from every language's trigram counts, not calibrated yet."""
        languages = sorted(counts)
        code = codewords(len(languages))
        shares = np.stack([(counts[x] + 0.05) / (counts[x].sum() + 0.05 * BUCKETS) for x in languages]) if languages else np.zeros((0, BUCKETS))
        weights = np.stack([np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) for bit in code.T]) if code.size else np.zeros((0, BUCKETS))
        return cls(languages, code, weights.astype(np.float32), *(np.full(len(weights), x) for x in (0.0, 1.0, 1.0)))

    def calibrate(self, found: np.ndarray, labels: list[str]) -> None:
        """Sets every bit's threshold, scale and reliability by the evidence for labelled texts."""
        truth = self.code[[self.languages.index(x) for x in labels]]
        ones, zeros = (np.array([f[t == side].mean() for f, t in zip(found.T, truth.T, strict=True)]) for side in (1, -1))
        self.middle, self.spread = (ones + zeros) / 2, np.maximum((ones - zeros) / 2, 1e-6)
        self.trust = np.maximum(2 * ((found > self.middle) == (truth > 0)).mean(0) - 1, 0.01)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """What every bit's classifier says of every text: its mean weight, one column per bit."""
        hashed, bounds = trigrams(texts)
        sizes = np.diff(bounds)[::2]
        return np.stack([np.add.reduceat(w[hashed], bounds, dtype=np.float64)[::2] / sizes for w in self.weights], 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and ambiguity of every text; `und` with probability 0 where there are no letters."""
        names, scores, close = self._nearest(texts)
        blank = np.array([not LETTER.search(t) for t in texts], bool)
        return [UNKNOWN if b else n for b, n in zip(blank, names, strict=True)], np.where(blank, 0.0, scores), close & ~blank

    def _nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if len(self.languages) < 2:
            name = self.languages[0] if self.languages else UNKNOWN
            return [name] * len(texts), np.full(len(texts), float(bool(self.languages))), np.zeros(len(texts), bool)
        said = np.clip((self.evidence(texts) - self.middle) / self.spread, -3, 3)
        loss = (np.logaddexp(0, -2 * said[:, None, :] * self.code) * self.trust).sum(2) / self.trust.sum()
        chances = np.exp(-self.sharpness * (loss - loss.min(1, keepdims=True)))
        chances /= chances.sum(1, keepdims=True)
        best = np.sort(chances, 1)
        return [self.languages[i] for i in loss.argmin(1)], best[:, -1], best[:, -1] - best[:, -2] < self.margin


def count_trigrams(texts: DataFrame) -> dict[str, np.ndarray]:
    """Trigram counts of all texts of every label, from rows of label and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                labels, found = np.array(part["label"].to_pylist(), object), part["text"].to_pylist()
                for label in set(labels):
                    hashed, _ = trigrams([found[i] for i in np.flatnonzero(labels == label)])
                    counts[label] = counts.get(label, 0) + np.bincount(hashed, minlength=BUCKETS)
        for label, held in counts.items():
            some = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some), pa.array(held[some])], ["label", "bucket", "n"])

    sums = texts.mapInArrow(run, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    labels, buckets, n = (sums[c].to_numpy() for c in ("label", "bucket", "n"))
    return {x: np.bincount(buckets[labels == x], n[labels == x], BUCKETS) for x in set(labels)}


def train(docs: DataFrame, label: str = "lang", per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> Identifier:
    """An identifier fitted to at most about `per_language` texts of every label, whole as they are.

    Texts stay in Spark's tasks; only counts and each text's evidence are collected.
    Rows without text or label teach nothing.
    """
    usable = docs.where(F.col(label).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    texts = even_sample(usable, label, id_col, per_language).select(F.col(label).cast("string").alias("label"), F.col(text_col).alias("text"))
    model = Identifier.fit(count_trigrams(texts))
    if model.code.size:
        rows = map_texts(texts, lambda t: [pa.array(list(model.evidence(t)), pa.list_(pa.float64()))], "found array<double>", "label").collect()
        model.calibrate(np.array([r.found for r in rows]), [r.doc_id for r in rows])
    return model


def identify(docs: DataFrame, model: Identifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Null texts and texts without letters are `und` with score 0.  Every row
    gives one row, so repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: list(shared.value.predict(texts)), "lang_pred string, score double, ambiguous boolean", id_col, text_col)


def keep_identified(docs: DataFrame, model: Identifier, text_col: str = "text") -> DataFrame:
    """The documents, as they are, whose language is found without doubt: neither `und` nor ambiguous.

    A model that has learned no language keeps every document with a letter.
    Of equally near languages the first in the alphabet is the nearest, which is ambiguous.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                names, _, close = shared.value.predict([t or "" for t in part[text_col].to_pylist()])
                yield part.filter(pa.array([n != UNKNOWN and not c for n, c in zip(names, close, strict=True)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
