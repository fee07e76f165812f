r"""Strict parsing of delimited text fields.

Patterns end in ``\z`` (end of text), not ``$``, which would also accept a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, and the exponent that doubles far from one are written with.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exactly yyyy-MM-dd HH:mm.
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# Exactly yyyy-MM-dd.
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column | str) -> Column:
    """Split on every comma, keeping empty trailing fields; no quoting."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field, NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def parse_decimal(text: Column) -> Column:
    """Double of a decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_RE), text.cast("double"))


def parse_minute_timestamp(text: Column) -> Column:
    """``timestamp_ntz`` of exactly ``yyyy-MM-dd HH:mm`` naming a real date and time, else NULL."""
    return F.when(text.rlike(DATETIME_RE), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Date of exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(text.rlike(DATE_RE), text.try_cast("date"))
