"""Partitions that grow in number, not in size, with the rows to be grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread(rows: DataFrame, *keys: str | Column, each: int = 1_000_000) -> DataFrame:
    """Rows with equal ``keys`` in one partition, about ``each`` rows in a partition.

    Where almost every row is a group of its own, combining groups before a shuffle saves nothing and a task keeps
    all groups of its share of a file in memory.  Grouping spread rows by the same keys
    needs no other shuffle, and a task holds one partition's groups.  The rows are counted first,
    which for a Parquet table reads no column.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))
    return rows.repartition(parts, *keys)
