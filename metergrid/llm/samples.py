"""Bounded samples of labelled rows, to fit models on."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """A fixed fold number of every key, to hold rows out by."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % folds


def even_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About `per_label` rows of every label, the same ones in every run.

    A row is taken when the hash of its key falls below its label's rate, so
    nothing is sorted or shuffled.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*chain.from_iterable((F.lit(r[label]), F.lit(min(1.0, per_label / r["count"]))) for r in counts))
    return rows.where((F.xxhash64(F.col(key), F.lit(7)) % 1_000_000 + 1_000_000) % 1_000_000 < rates[F.col(label)] * 1_000_000)
