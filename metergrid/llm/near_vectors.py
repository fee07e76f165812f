"""Finds vectors that nearly repeat each other, and the groups they form.

1. Equal vectors count as one.  The others are dealt to shards of bounded size.
2. Each shard becomes a small-world graph (`small_world`).  Its beams widen until an
   audit against all nodes finds nearly every link.
3. Every vector queries every shard.  Cosines decide what is linked; where a ball of
   close vectors lies wholly within reach, the angles to its centre show that.  So a large
   group of near copies costs each member one look, and one link, per shard.
4. Links unite vectors into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.llm.components import components
from metergrid.llm.small_world import BATCH, SmallWorld
from metergrid.workspace import run_dir

#: Vectors of a shard, and the fewest shards, so that small tables are searched in parallel too.
SHARD, FEWEST = 1 << 16, 8
#: The first width of a beam, the vectors that an audit looks up, and the share of links it has to find.
WIDTH, AUDITED, RECALL = 8, 512, 0.99
#: Angles closer than this to the limit are settled by cosines.
MARGIN = 1e-6


class Shard:
    """The vectors of one shard, with ids and numbers of copies, ready to be searched for links."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, least: float) -> None:
        order = np.random.default_rng(0).permutation(len(ids))
        self.ids, self.copies, self.vectors, self.least = ids[order], copies[order], vectors[order], least
        self.angle = np.arccos(least)
        world = self.world = SmallWorld(self.vectors, np.cos(self.angle / 2 - MARGIN))
        self.centres = self.vectors[world.centres[: world.size]]
        self.members = np.argsort(world.ball, kind="stable")
        self.bounds = np.searchsorted(world.ball[self.members], np.arange(world.size + 1))
        own = np.einsum("ij,ij->i", self.vectors, self.centres[world.ball])
        own[world.centres[: world.size]] = 1
        self.radius = np.zeros(world.size)
        np.maximum.at(self.radius, world.ball, np.arccos(np.clip(own, -1, 1)))
        self.weight = np.bincount(world.ball, self.copies, world.size).astype(np.int64)
        self.reach = np.cos(min(np.pi, self.angle + self.radius.max() + 1e-3))
        self.width = WIDTH
        sample = self.vectors[:AUDITED]
        truth = int((sample.astype(np.float32) @ world.nodes[: world.size].T >= self.reach).sum())
        while len(self.near(sample)[0]) < RECALL * truth:
            self.width *= 2

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a node whose ball may hold links."""
        world, width = self.world, self.width
        queries, left = queries.astype(np.float32), np.arange(len(queries))
        rows, nodes = [], []
        while len(left):
            if width >= world.size:
                row, node = np.nonzero(queries[left] @ world.nodes[: world.size].T >= self.reach)
                return np.concatenate([*rows, left[row]]), np.concatenate([*nodes, node])
            found, cosines = world.nearest(queries[left], width)
            # A beam full of links may have missed some: it is widened.
            full = cosines[:, -1] >= self.reach
            row, place = np.nonzero((cosines >= self.reach) & ~full[:, None])
            rows.append(left[row])
            nodes.append(found[row, place])
            left, width = left[full], 2 * width
        return np.concatenate([*rows, left]), np.concatenate([*nodes, left])

    def links(self, ids: np.ndarray, queries: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query and ball with links: the query's id, how many vectors it is linked with there, and the id of one.

        `own` has the queries' places in the shard, if it holds them.
        """
        row, node = self.near(queries)
        if own is not None:
            # A vector's own ball is known and needs no luck.
            pairs = np.unique(np.concatenate([row * self.world.size + node, np.arange(len(own)) * self.world.size + self.world.ball[own]]))
            row, node = pairs // self.world.size, pairs % self.world.size
        angle = np.arccos(np.clip(np.einsum("ij,ij->i", self.centres[node], queries[row]), -1, 1))
        whole = angle + self.radius[node] <= self.angle - MARGIN
        count, other = np.where(whole, self.weight[node], 0), self.ids[self.world.centres[node]]
        partly = np.flatnonzero(~whole & (angle - self.radius[node] <= self.angle + MARGIN))
        for ball in np.unique(node[partly]):
            asking = partly[node[partly] == ball]
            members = self.members[self.bounds[ball] : self.bounds[ball + 1]]
            linked = queries[row[asking]] @ self.vectors[members].T >= self.least
            count[asking] = linked @ self.copies[members]
            other[asking] = self.ids[members[linked.argmax(1)]]
        if own is not None:
            count -= np.where(self.world.ball[own[row]] == node, self.copies[own[row]], 0)
        some = count > 0
        return ids[row[some]], count[some], other[some]


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shard_links(rows: DataFrame, least: float) -> DataFrame:
    """id, links and other from rows of size, shard, guest, id, copies and x, in which a shard's own vectors come before its guests."""

    def told(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, shard = None, [], None

        def open_shard() -> Iterator[pa.RecordBatch]:
            nonlocal shard
            ids, copies, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            shard = Shard(ids, copies, vectors, least)
            for i in range(0, len(ids), BATCH):
                part = np.arange(i, min(i + BATCH, len(ids)))
                yield told(shard.links(shard.ids[part], shard.vectors[part], part))

        for batch in batches:
            size, number, guest = (batch[c].to_numpy(zero_copy_only=False) for c in ("size", "shard", "guest"))
            change = (size[1:] != size[:-1]) | (number[1:] != number[:-1]) | (guest[1:] != guest[:-1])
            cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(batch)]])
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if now != (size[a], number[a]):
                    if held:
                        yield from open_shard()
                    now, shard = (size[a], number[a]), None
                part = batch.slice(a, b - a)
                ids, vectors = part["id"].to_numpy(), unit_vectors(part)
                if not guest[a]:
                    held.append((ids, part["copies"].to_numpy(), vectors))
                    continue
                if held:
                    yield from open_shard()
                for i in range(0, len(ids) if shard else 0, BATCH):
                    yield told(shard.links(ids[i : i + BATCH], vectors[i : i + BATCH]))
        if held:
            yield from open_shard()

    return rows.mapInArrow(run, "id long, links long, other long")


def near_duplicates(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row: vec_id, n_links, component_id and kept.

    Vectors with a cosine of at least `least` are linked.  n_links counts the others that a
    vector is linked with; component_id is the smallest id that links reach, its own included;
    kept is true for the row that has this id.  No pair below `least` is linked; of those above, audits
    find at least 99 % within each shard.

    Vectors that are null, empty or zero, or hold null or non-finite components, and rows without id, are
    linked with nothing.  Only vectors of equal length are compared.  Repeated rows count as one vector.
    """
    spark = vectors.sparkSession
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    fine = F.col("vec_id").isNotNull() & ~F.exists("x", odd) & F.exists("x", lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("x")).select("vec_id", F.when(fine, F.col("x")).alias("x"))

    path = f"{run_dir(spark, 'near_duplicates')}/distinct"
    rows.where("x IS NOT NULL").distinct().groupBy("x").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(path)
    known = spark.read.parquet(path)
    shards = max(FEWEST, -(-known.count() // SHARD))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    everywhere = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    asked = everywhere.select(F.size("x").alias("size"), "shard", (F.col("shard") != home).alias("guest"), "id", "copies", "x")
    dealt = asked.repartitionById(shards, F.pmod(F.col("shard") + F.col("size"), F.lit(shards)).cast("int"))
    path = path.replace("distinct", "links")
    shard_links(dealt.sortWithinPartitions("size", "shard", "guest", "id"), least).write.parquet(path)
    links = spark.read.parquet(path)

    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    named = known.join(totals, "id", "left").join(roots, "id", "left")
    named = named.select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    found = rows.join(named, "x", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
