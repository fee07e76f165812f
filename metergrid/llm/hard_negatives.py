"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

1. Vectors and anchors lie in blocks of bounded size, and every block of anchors
   meets every block of vectors.  A first pass finds each anchor's positives.
2. A second pass knows the positives' scores, each of which opens a window of
   scores for its negatives.  Of every block it keeps the first few negatives
   in each window, as a combiner before the shuffle.
3. Positives and negatives are shuffled by anchor and sorted by a packed key of
   anchor, falling score and id.  One pass over the sorted rows opens a window at
   every positive and tells the negatives that fall into it; no anchor's rows are
   ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metergrid.llm.vector_search import integer_vectors

BLOCK = 4096
ANCHORS = 512
#: Products of doubles are exact up to here.
EXACT = 1 << 53


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all anchors with all vectors; they have to fit 64 bits."""
    if not anchors.size or not vectors.size:
        return np.zeros((len(anchors), len(vectors)), np.int64)
    if float(np.abs(anchors).max()) * float(np.abs(vectors).max()) * anchors.shape[1] < EXACT:
        return (anchors.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return anchors @ vectors.T


def packed(rows: DataFrame, limit: int, name: str, *more: str) -> tuple[DataFrame, int]:
    """The rows in groups of about `limit`: size (of the vectors), the group's number as `name`, and the rows as an array of that name with _rows; and how many groups there are."""
    groups = max(1, -(-rows.count() // limit))
    columns = ["vec_id", "label", "v", *more]
    number = F.pmod(F.xxhash64("vec_id", "v"), F.lit(groups)).cast("int")
    # The count is given because a block's work costs far more than its size suggests.
    dealt = rows.withColumn(name, number).repartition(groups, "size", name)
    return dealt.groupBy("size", name).agg(F.collect_set(F.struct(*columns)).alias(f"{name}_rows")), groups


def meet(blocks: DataFrame, count: int, anchors: DataFrame, work: Callable[..., Iterator[tuple]], more: str = "") -> DataFrame:
    """anchor_id, score and vec_id of the rows that `work` picks from every block for every anchor."""
    wanted, _ = packed(anchors, ANCHORS, "set", *([more] if more else []))
    everywhere = wanted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    def arrays(rows: pa.StructArray) -> list[np.ndarray]:
        ids, labels = rows.field("vec_id").to_numpy(), rows.field("label").to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        return [ids[order], labels[order], rows.field("v").flatten().to_numpy().reshape(len(ids), -1)[order], order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                asked = batch["set_rows"][i].values
                anchor_ids, anchor_labels, anchor_vectors, order = arrays(asked)
                ids, labels, vectors, _ = arrays(batch["block_rows"][i].values)
                scores = products(anchor_vectors, vectors)
                given = [asked.field(more)[int(j)].as_py() for j in order] if more else [None] * len(order)
                picked = [work(ids, row, labels == label, ids == own, extra) for own, label, row, extra in zip(anchor_ids, anchor_labels, scores, given, strict=True)]
                owners = np.repeat(anchor_ids, [len(p) for p in picked])
                places = np.concatenate(picked)
                rows = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(scores[rows, places]), pa.array(ids[places])], ["anchor_id", "score", "vec_id"])

    # Every block gets its own copy of the anchors: far more than their table's size suggests, and too much to broadcast.
    pairs = blocks.join(everywhere.hint("merge"), ["size", "block"]).select("set_rows", "block_rows")
    return pairs.mapInArrow(run, "anchor_id long, score long, vec_id long")


def highest(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, in falling order, ties to the smaller place."""
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        above, level = places[scores[places] > least], places[scores[places] == least]
        places = np.concatenate([above, level[: k - len(above)]])
    return places[np.argsort(-scores[places], kind="stable")]


def windows(rows: DataFrame, negatives: int, low: int, high: int) -> DataFrame:
    """The result of `hard_negatives` from rows of key (anchor_id, falling, negative, vec_id), sorted by it."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_windows, before = None, [], None
        for batch in batches:
            found = []
            for key in zip(*(batch["key"].field(i).to_pylist() for i in range(4)), strict=True):
                anchor, falling, negative, vec_id = key
                if key == before:
                    continue
                if before is None or anchor != now:
                    now, open_windows = anchor, []
                before = key
                if not negative:
                    open_windows.append([vec_id, -falling, 0])
                    continue
                for window in open_windows:
                    if window[2] < negatives and low * window[1] <= -100 * falling <= high * window[1]:
                        window[2] += 1
                        found.append((anchor, window[0], window[2], vec_id, window[1], -falling))
                # A window that is full or lies above all that follows can close.
                open_windows = [w for w in open_windows if w[2] < negatives and low * w[1] <= -100 * falling]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    ordered = rows.repartition("key.anchor_id").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Scores are inner products of floor(scale * x) over all components x.  An anchor's positives are
    the `positives` other rows of its label with the highest scores.  Each is given the `negatives`
    highest-scoring rows of other labels whose scores lie between `low` and `high` percent of its own.
    Ties go to the smaller id; where there are fewer, all are given, and a positive without any gives no row.

    Rows without id or label, and vectors that are null or hold null or non-finite
    components, take no part.  Only vectors of equal length are compared, and
    repeated rows count once.
    """
    clean = lambda rows: integer_vectors(rows.where(F.col(label_col).isNotNull()), id_col, vector_col, scale, label_col)
    known, asked = clean(vectors), clean(anchors)
    blocks, count = packed(known, BLOCK, "block")

    def same_label(ids: np.ndarray, scores: np.ndarray, same: np.ndarray, own: np.ndarray, _: None) -> np.ndarray:
        return highest(scores, np.flatnonzero(same & ~own), positives)

    def in_windows(ids: np.ndarray, scores: np.ndarray, same: np.ndarray, own: np.ndarray, tops: list[int]) -> np.ndarray:
        others = np.flatnonzero(~same & ~own)
        near = others[(100 * scores[others] >= low * min(tops)) & (100 * scores[others] <= high * max(tops))]
        near = near[np.argsort(-scores[near], kind="stable")]
        falling = -100 * scores[near]
        starts = np.searchsorted(falling, [-high * top for top in tops])
        picked = [near[a : a + negatives][falling[a : a + negatives] <= -low * top] for a, top in zip(starts, tops, strict=True)]
        return np.unique(np.concatenate(picked))

    ranked = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = meet(blocks, count, asked, same_label).distinct().withColumn("rank", ranked).where(F.col("rank") <= positives).drop("rank").checkpoint()
    tops = best.groupBy("anchor_id").agg(F.collect_set("score").alias("tops"))
    opened = asked.join(tops, asked["vec_id"] == tops["anchor_id"]).drop("anchor_id")
    others = meet(blocks, count, opened, in_windows, "tops")
    key = lambda negative: F.struct("anchor_id", (-F.col("score")).alias("falling"), F.lit(negative).alias("negative"), "vec_id").alias("key")
    return windows(best.select(key(False)).unionAll(others.select(key(True))), negatives, low, high)
