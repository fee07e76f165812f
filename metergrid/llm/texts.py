"""Runs a Python function over whole texts inside Spark tasks, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; a longer text forms a batch of its own.
BATCH_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts that hold about `limit` bytes of `column` each."""
    length = pc.binary_length if pa.types.is_string(batch[column].type) else pc.list_value_length
    sizes = pc.fill_null(length(batch[column]), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def map_texts(docs: DataFrame, work: Callable[[list[str]], list], columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `doc_id`, then what `work` returns for the texts, column by column.

    `columns` is their schema as DDL.  A null text counts as empty.  `text_col`
    may also hold arrays, which `work` then gets as lists.
    """
    empty = F.lit("") if docs.schema[text_col].dataType == T.StringType() else F.array()
    named = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), empty).alias("text"))
    added = T.StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for part in slices(batch):
                found = work(part["text"].to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, k) for x, k in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], ["doc_id", *added.names])

    return named.mapInArrow(run, T.StructType([named.schema["doc_id"], *added]))
