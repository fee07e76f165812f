"""Exact deduplication of whole texts by recursive hash partitioning.

Texts go to buckets by their hash.  A task keeps its bucket's texts in an
open-addressing table that compares complete contents.  When the table is
full, texts that are not in it yet go to spill files in the shared folder,
and the next pass deals them out anew by another hash, until all have been
settled.  Before the first pass every task merges the copies in its own input, so a
text that makes up a third of the corpus reaches its bucket once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metergrid.llm.texts import slices
from metergrid.workspace import run_dir

#: Bytes of text that one table may hold.
TABLE_BYTES = 96 << 20
#: Buckets of the first pass; beyond about this many, further passes cost less than ever smaller shuffle files.
MOST_BUCKETS = 20_000


def normalised(text: str | Column) -> Column:
    """The text with every run of blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class Table:
    """Distinct texts in slots found by hash and linear probing, with their smallest id and row count."""

    def __init__(self, limit: int) -> None:
        self.limit, self.held = limit, 0
        self.slots = np.full(1024, -1)
        self.hashes: list[int] = []
        self.rows: list[list] = []

    def _slot(self, key: int, text: str) -> int:
        """The slot that holds the text, or the free one where it belongs."""
        slots, mask = self.slots, len(self.slots) - 1
        at = key & mask
        while (i := slots[at]) >= 0 and not (self.hashes[i] == key and self.rows[i][0] == text):
            at = (at + 1) & mask
        return at

    def add(self, key: int, text: str, digest: str, doc_id: object, rows: int) -> bool:
        """Count a record; False if its text is new and the table is full."""
        at = self._slot(key, text)
        if (i := self.slots[at]) >= 0:
            known = self.rows[i]
            known[3] += rows
            if known[2] is None or doc_id is not None and doc_id < known[2]:
                known[2] = doc_id
            return True
        if self.rows and self.held >= self.limit:
            return False
        self.slots[at] = len(self.rows)
        self.hashes.append(key)
        self.rows.append([text, digest, doc_id, rows])
        self.held += 4 * len(text) + 200
        if 2 * len(self.rows) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1)
            for i, (h, row) in enumerate(zip(self.hashes, self.rows, strict=True)):
                self.slots[self._slot(h, row[0])] = i
        return True


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in slices(batch):
            yield from zip(*(part[name].to_pylist() for name in ("key", "text", "digest", "doc_id", "rows")), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1] or "") + 100
        if size > 8 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per distinct text: digest (SHA-256 of its normalised form), keep_id and group_size."""
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("text"))
    records = texts.select(F.xxhash64("text").alias("key"), "text", F.sha2("text", 256).alias("digest"), "doc_id", F.lit(1).cast("long").alias("rows"))
    fields = T.StructType([T.StructField(f.name, f.dataType) for f in records.schema])
    schema = to_arrow_schema(fields)

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple]:
            table = Table(table_bytes // 4)
            for record in _records(batches):
                if not table.add(*record):
                    yield from ((h, *row) for h, row in zip(table.hashes, table.rows, strict=True))
                    table = Table(table_bytes // 4)
                    table.add(*record)
            yield from ((h, *row) for h, row in zip(table.hashes, table.rows, strict=True))

        return _batches(merged(), schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settled texts come without their text; the others are to be dealt out again."""

        def settled() -> Iterator[tuple]:
            table = Table(table_bytes)
            for record in _records(batches):
                if not table.add(*record):
                    yield record
            yield from ((h, None, *row[1:]) for h, row in zip(table.hashes, table.rows, strict=True))

        return _batches(settled(), schema)

    # As many buckets as it takes for each to fill half a table, so that one pass settles nearly all.
    count, held = docs.agg(F.count("*"), F.sum(4 * F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 200)).first()
    needed = min(count, MOST_BUCKETS, -(-2 * (held or 0) // table_bytes))
    folder = run_dir(spark, "exact_dedup")
    waiting, passes = records.mapInArrow(merge_copies, fields), []
    while True:
        number = F.xxhash64("key", F.lit(len(passes)))
        dealt = waiting.repartition(number) if passes else waiting.repartition(max(needed, int(spark.conf.get("spark.sql.shuffle.partitions"))), number)
        path = f"{folder}/pass={len(passes)}"
        dealt.mapInArrow(settle, fields).write.parquet(path)
        passes.append(spark.read.schema(fields).parquet(path))
        waiting = passes[-1].where(F.col("text").isNotNull())
        if waiting.isEmpty():
            break
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found.where(F.col("text").isNull()).select("digest", F.col("doc_id").alias("keep_id"), F.col("rows").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with the smallest id stays; null ids come last.
    Null texts count as empty, and empty texts are copies of each other.  Rows that repeat both id and
    text are one document, reported once, but count in `group_size`.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(text_col), 256).alias("digest")).distinct()
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return own.join(groups(docs, id_col, text_col), "digest").select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: whole rows, one for every distinct text."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.sha2(normalised(text_col), 256).alias("own_digest"))
    first = (F.col("own_digest") == F.col("digest")) & F.col("own_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups(docs, id_col, text_col), first).dropDuplicates(["own_digest", "own_id"]).select("row.*")
