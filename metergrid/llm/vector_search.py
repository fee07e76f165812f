"""Exact search for the vectors with the largest inner products.

Vectors lie in blocks of bounded size.  In a block every dimension has a list
of its vectors sorted by that component.  A query reads all lists from the end
that adds most to its score and scores each vector when it first appears.  The
components reached so far bound the score of every vector not seen yet; once
the k-th best score beats that bound, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERIES = 1024
#: Entries read from every list in the first round; each later round doubles the depth.
FIRST_DEPTH = 32


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, label_col: str | None = None) -> DataFrame:
    """vec_id, v (floor(scale * x) of every component), size and, if asked for, label; without rows that hold null or non-finite components."""
    x = F.transform(vector_col, lambda c: c.cast("double"))
    odd = F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    label = [F.col(label_col).alias("label")] if label_col else []
    found = rows.select(F.col(id_col).alias("vec_id"), x.alias("x"), *label).where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & ~odd)
    return found.select("vec_id", F.transform("x", lambda c: F.floor(c * scale).cast("long")).alias("v"), F.size("x").alias("size"), *(["label"] if label_col else []))


def exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest type in which all inner products are exact."""
    if not vectors.size:
        return np.int64
    most = np.abs(vectors.astype(float)).max(0) @ np.abs(queries.astype(float)).max(0)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_of_block(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's k best vectors in a block, ties to the smaller id.

    `order` has the rows sorted by each component in turn.  Query and vectors are
    whole numbers of a type that holds their products exactly.
    """
    used = np.flatnonzero(query)
    lists = np.where(query[used, None] > 0, order[used, ::-1], order[used])
    seen = ids == own
    best_ids, best = ids[:0], np.zeros(0, vectors.dtype)
    read, depth = 0, FIRST_DEPTH
    while True:
        met = seen.copy()
        met[lists[:, read:depth] if len(used) else slice(None)] = True
        new = np.flatnonzero(met != seen)
        seen = met
        best_ids, best = np.append(best_ids, ids[new]), np.append(best, vectors[new] @ query)
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        if depth >= len(ids) or not len(used):
            return best_ids, best
        bound = query[used] @ vectors[lists[:, depth - 1], used]
        if len(best) == k and best[-1] > bound:
            return best_ids, best
        read, depth = depth, 2 * depth


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's k largest inner products: query_id, rank (from 1), vec_id, score.

    Scores are integers, taken from floor(scale * x) of every component x.
    A query is never its own answer.  Ties go to the smaller id.  Vectors that are null or hold null or
    non-finite components take no part, and only vectors of equal length are
    compared.  Repeated rows count once; a query with fewer than k partners gets them all.
    """
    known, asked = (integer_vectors(x, id_col, vector_col, scale) for x in (vectors, queries))
    blocks, sets = (max(1, -(-x.count() // n)) for x, n in ((known, BLOCK), (asked, QUERIES)))
    # The count is given because a block's search costs far more than its size suggests.
    blocked = known.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).repartition(blocks, "size", "block")
    packed = blocked.groupBy("size", "block").agg(F.collect_set(F.struct("vec_id", "v")).alias("rows"))
    wanted = asked.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(sets)).alias("set")).agg(F.collect_set(F.struct("vec_id", "v")).alias("asked"))
    everywhere = wanted.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.values.field("vec_id").to_numpy()
        return ids, rows.values.field("v").flatten().to_numpy().reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, components = unpack(batch["rows"][i])
                order = np.argsort(components, axis=0, kind="stable").T
                query_ids, asked_vectors = unpack(batch["asked"][i])
                exact = exact_type(asked_vectors, components)
                components = components.astype(exact)
                found = [(q, *best_of_block(v, q, ids, components, order, k)) for q, v in zip(query_ids, asked_vectors.astype(exact), strict=True)]
                columns = [np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]), *(np.concatenate([f[j] for f in found]) for j in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    # Every block gets its own copy of the queries: far more than their table's size suggests, and too much to broadcast.
    pairs = packed.join(everywhere.hint("merge"), ["size", "block"]).select("rows", "asked")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
