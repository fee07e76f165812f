"""Exact Jaccard join of documents on word shingles.

1. Every document becomes a set of hashed shingles; equal sets count as one.
2. Sets that share a signature (`partenum`) are candidates.  Where many sets share
   one, each joins one block of bounded size, among the sets that share its most
   crowded signature.  Links within blocks hold most of a large group of near
   copies together.
3. Signatures whose sets are all connected are done.  Where many sets share one of the
   others, the connected parts meet by one set each.
4. What is still apart meets around leaders: each signature names one of its sets, and most
   signatures of similar texts name the same.  Tasks compare sketches of a leader's
   sets in cells of bounded size, and only pairs that sketches allow are compared as sets.

So no link is lost, and a group of near copies is never paired up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.llm.components import components
from metergrid.llm.partenum import Bands, may_link, sketch
from metergrid.llm.shingles import A, shingle_sets, spread
from metergrid.llm.texts import slices
from metergrid.workspace import run_dir

#: Sets that are compared with each other in one task step.
BLOCK = 256
#: From this many sets on, those that share a signature are first compared in blocks.
CROWD = 5
#: Sketches that meet as many others in one task step.
CELL = 1024
#: Size of the filter that keeps texts without candidates out of the shuffle.
FILTER_BITS = 1 << 25


def set_key(elements: np.ndarray) -> int:
    """A 64-bit name for a set of hashes."""
    return int(np.add.reduce(spread(elements ^ A)).view(np.int64)) if len(elements) else 0


def described(texts: DataFrame, words: int) -> DataFrame:
    """Per row of doc_id, text_hash, text: doc_id, text_hash, and its set's size n, key and sketch.

    Copies after the first in a task come without sketch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"].to_pylist(), words)
                keys = [set_key(s) for s in sets]
                sketches = [sketch(s) if first else None for s, first in zip(sets, firsts(keys, sets, met), strict=True)]
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], *columns], ["doc_id", "text_hash", "n", "key", "sketch"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long, n long, key long, sketch binary")


def signed(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """signature and key of every set, once per task for copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, met = Bands(percent), set()
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part["text"].to_pylist(), words)
                keys = [set_key(s) for s in sets]
                found = [(k, bands.signatures(s)) for k, s, first in zip(keys, sets, firsts(keys, sets, met), strict=True) if first]
                if found:
                    signatures = np.concatenate([x for _, x in found]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(np.repeat([k for k, _ in found], [len(x) for _, x in found]))], ["signature", "key"])

    return texts.select("text").mapInArrow(run, "signature long, key long")


def firsts(keys: list[int], sets: list[np.ndarray], met: set[int]) -> list[bool]:
    """Whether each set is not empty and was not met before; remembers those that are new."""
    return [len(s) > 0 and k not in met and not met.add(k) for k, s in zip(keys, sets, strict=True)]


def sharing(rows: DataFrame) -> DataFrame:
    """The distinct rows of signature and key whose signature several keys share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, told = None, 0, True
        for batch in batches:
            signature, key = (batch[i].to_numpy() for i in range(2))
            if not len(key):
                continue
            new = np.concatenate([[last is None or signature[0] != last[0]], signature[1:] != signature[:-1]])
            again = np.concatenate([[not new[0] and key[0] == last[1]], ~new[1:] & (key[1:] == key[:-1])])
            start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
            more = ~new & ~again
            # A signature's first row is told once a second key turns up.
            owner = start[more]
            firsts = np.unique(owner[owner >= 0])
            out = [(signature[more], key[more]), (signature[firsts], key[firsts])]
            if not told and (owner == -1).any():
                out.append((signature[:1], np.array([first])))
                told = True
            if start[-1] >= 0:
                told, first = bool(len(firsts)) and firsts[-1] == start[-1], key[start[-1]]
            last = (signature[-1], key[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["signature", "key"])

    ordered = rows.repartition("signature").sortWithinPartitions("signature", "key")
    return ordered.mapInArrow(run, "signature long, key long")


def ruled_in(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sizes and sketches (n_a, s_a, n_b, s_b) allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("n_a", "n_b", "s_a", "s_b")), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([may_link(m + n, x, y, percent) for m, n, x, y in rows], pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def links_within(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that join all that are connected inside the group."""
    sizes = np.array([len(s) for s in sets])
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, number, count = np.unique(elements, return_inverse=True, return_counts=True)
    shared = count > 1
    number, owners = (np.cumsum(shared) - 1)[number[shared[number]]], owners[shared[number]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(number, kind="stable")
    number, owners = number[order], owners[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(number, (low, low + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[a:b], number[a:b] - low] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1)
    roots = np.arange(len(sets))
    found = []
    for i, j in np.argwhere(linked):
        if roots[i] != roots[j]:
            roots[roots == roots[j]] = roots[i]
            found.append((int(keys[i]), int(keys[j])))
    return found


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each group, which is their first column, from rows sorted by it."""
    now, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and row[0] != now:
                yield held
                held = []
            now = row[0]
            held.append(row)
    if held:
        yield held


def allowed(cells: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of every cell that are not connected, and that sizes and sketches allow to be linked.

    Rows hold cell, key, root, outside, n and sketch.  Sets that are not `outside` are connected with each other.
    """

    def within(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        _, keys, roots, outside, sizes, sketches = zip(*rows, strict=True)
        roots, n = np.array(roots), np.array(sizes)
        parts = min(map(len, sketches))
        folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, parts)) for x in sketches])
        for i in np.flatnonzero(outside):
            near = np.flatnonzero((roots != roots[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
            differing = np.count_nonzero(folded[near] != folded[i], axis=1)
            for j in near[differing * (100 + percent) <= (n[near] + n[i]) * (100 - percent)]:
                if may_link(sizes[i] + sizes[j], sketches[i], sketches[j], percent):
                    yield min(keys[i], keys[j]), max(keys[i], keys[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_group(batches):
            if pairs := set(within(rows)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], ["a", "b"])

    ordered = cells.select("cell", "key", "root", "outside", "n", "sketch").repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def compare(groups: DataFrame, percent: int) -> DataFrame:
    """Links a, b inside every group of rows with group, key and elements."""

    def found(group: list[tuple[int, bytes]]) -> list[tuple[int, int]]:
        unique = dict(group)
        if len(unique) < 2:
            return []
        return links_within(np.array(list(unique)), [np.frombuffer(x, np.uint64) for x in unique.values()], percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_group(batches):
            if links := found([(key, elements) for _, key, elements in rows]):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    ordered = groups.select("group", "key", "elements").repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(run, "a long, b long")


def probably_in(rows: DataFrame, wanted: DataFrame, hashed: str, wanted_hash: str) -> DataFrame:
    """The rows whose hash may be among the wanted ones, so that most others need no shuffle.

    One bit per hash value, modulo FILTER_BITS, is sent to the tasks: 4 MB however many are wanted.
    """
    number = lambda c: F.pmod(F.col(c), F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(number(wanted_hash)).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number(wanted_hash))).alias("bits"))
    place = F.bitmap_bit_position(number(hashed))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(number(hashed)) == F.col("part"))
    return found.where(byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0).drop("part", "bits")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of shingles of `words` words have
    at least `percent` percent of their union in common.  `component_id` is the
    smallest id that links reach, the document's own included.  A text with fewer
    words has one shingle; texts without words, or null, have none and are linked with
    nothing.  Words are compared without regard to the case of A to Z.  Every row gives
    one row; rows without an id are linked, but give no component its name.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar_documents")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = stored(described(texts, words), "documents")
    own = rows.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_hash")).alias("example"))
    members = stored(sharing(signed(texts, words, percent)), "candidates")

    known = rows.where(F.col("sketch").isNotNull()).select("key", "n", "sketch").dropDuplicates(["key"])

    def in_twos(pairs: DataFrame) -> DataFrame:
        """A group of two for every pair a, b."""
        return pairs.select(F.xxhash64("a", "b").alias("group"), F.explode(F.array("a", "b")).alias("key"))

    def around_leaders(shared: DataFrame) -> DataFrame:
        """Pairs of sets that share a signature, are not connected and may be linked.

        Most sets of a leader belong to one connected part.  The others meet all of its sets, in cells
        that take about CELL of the ones and CELL of the others.
        """
        drawn = F.min(F.struct(F.xxhash64("key").alias("draw"), "key"))["key"]
        stars = stored(shared.join(shared.groupBy("signature").agg(drawn.alias("leader")), "signature").select("leader", "key", "root").distinct(), "stars")
        parts = stars.groupBy("leader", "root").count()
        sizes = parts.groupBy("leader").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
        sizes = sizes.select("leader", "main", F.ceil(F.col("all") / CELL).alias("rows"), F.ceil((F.col("all") - F.col("most")) / CELL).alias("columns")).where("columns > 0")
        place = lambda count, seed: F.pmod(F.xxhash64("key", F.lit(seed)), count)
        upto = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
        across = F.transform(upto("columns"), lambda c: F.struct(place("rows", 1).alias("row"), c.alias("column")))
        down = F.transform(upto("rows"), lambda r: F.struct(r.alias("row"), place("columns", 2).alias("column")))
        placed = stars.join(sizes, "leader").withColumn("outside", F.col("root") != F.col("main"))
        placed = placed.withColumn("at", F.explode(F.when(F.col("outside"), F.array_union(across, down)).otherwise(across)))
        return in_twos(allowed(placed.select(F.xxhash64("leader", "at.row", "at.column").alias("cell"), "key", "root", "outside").join(known, "key"), percent))

    def meetings(shared: DataFrame) -> DataFrame:
        """Of every signature, one set of each connected part with one of the first part, unless sizes or sketches rule it out.

        The choice hardly depends on the signature, so the same pairs serve many signatures.
        """
        drawn = F.min(F.struct(F.xxhash64("key", F.lit(1)).alias("draw"), "key"))
        parts = shared.groupBy("signature", "root").agg(drawn.alias("one"))
        first = parts.groupBy("signature").agg(F.min(F.struct("root", "one")).alias("first"))
        pairs = parts.join(first, "signature").where(F.col("root") != F.col("first.root")).select(F.col("one.key").alias("x"), F.col("first.one.key").alias("y"))
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        for side, n, sketch in (("a", "n_a", "s_a"), ("b", "n_b", "s_b")):
            pairs = pairs.join(known.select(F.col("key").alias(side), F.col("n").alias(n), F.col("sketch").alias(sketch)), side)
        return in_twos(ruled_in(pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent), percent))

    def blocks(shared: DataFrame) -> DataFrame:
        """Every set in one group of about BLOCK sets that share its most crowded signature."""
        most = shared.groupBy("key").agg(F.max(F.struct("held", "signature")).alias("most"))
        place = F.pmod(F.xxhash64("key"), F.ceil(F.col("most.held") / BLOCK))
        return most.select(F.xxhash64("most.signature", place).alias("group"), "key")

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part["text"].to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(sets, pa.binary())], ["key", "elements"])

    def links(groups: DataFrame, name: str) -> DataFrame:
        """The links that hold each group's connected sets together."""
        groups = stored(groups, f"groups{name}")
        wanted = stored(groups.select("key").distinct().join(own, "key").select("key", "example"), f"examples{name}")
        at = texts["doc_id"].eqNullSafe(F.col("example.doc_id")) & (texts["text_hash"] == F.col("example.text_hash"))
        sets = probably_in(texts, wanted, "text_hash", "example.text_hash").join(wanted, at).select("key", "text").mapInArrow(elements, "key long, elements binary")
        return stored(compare(groups.join(sets, "key"), percent), f"links{name}")

    def unsettled(name: str) -> DataFrame:
        """Signatures whose sets are not all connected: signature, key, held and the key's root."""
        rooted = counted.join(joined.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        unequal = rooted.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("signature")
        return stored(rooted.join(unequal, "signature").select("signature", "key", "held", "root"), name)

    held = members.groupBy("signature").agg(F.count("*").alias("held"))
    counted = stored(members.join(held, "signature"), "counted")
    crowded = F.col("held") >= CROWD
    found = links(blocks(counted.where(crowded)), "0")
    joined = components(found)
    found = found.unionByName(links(meetings(unsettled("apart1").where(crowded)), "1"))
    joined = components(found)
    found = found.unionByName(links(around_leaders(unsettled("apart2")), "2"))
    joined = components(found)

    named = own.join(joined, own["key"] == joined["node"], "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    result = rows.select("doc_id", "n", "key").join(named.join(names, "root").select("key", "component_id"), "key", "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, as they are, with one of every group that links hold together: the one with the smallest id.

    Documents without an id come last.  Rows that repeat id and text count as one.
    """
    text_hash = F.xxhash64(F.coalesce(text_col, F.lit("")))
    ranked = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(text_hash, 2) + F.lit(1 << 62))
    rows = docs.select(F.struct("*").alias("row"), ranked.alias("own_id"), text_hash.alias("own_text"))
    found = similar_documents(rows.select("own_id", F.col(f"row.{text_col}").alias("text")), words, percent, "own_id")
    staying = found.where("doc_id = component_id").select("doc_id").distinct()
    return rows.join(staying, rows["own_id"] == staying["doc_id"]).dropDuplicates(["own_id", "own_text"]).select("row.*")
