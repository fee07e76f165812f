"""Time-of-day slots: a day cut into equal steps of ``slot_minutes``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def slots_per_day(slot_minutes: int = 10) -> int:
    """Number of slots in a day; ``slot_minutes`` must divide 1440."""
    if slot_minutes <= 0 or MINUTES_PER_DAY % slot_minutes:
        raise ValueError(f"slot_minutes must divide {MINUTES_PER_DAY}, got {slot_minutes}")
    return MINUTES_PER_DAY // slot_minutes


def slot_of(ts: Column | str, slot_minutes: int = 10) -> Column:
    """Slot of a timestamp: minute of day div ``slot_minutes``; seconds are ignored."""
    slots_per_day(slot_minutes)
    ts = F.col(ts) if isinstance(ts, str) else ts
    minute = F.hour(ts) * 60 + F.minute(ts)
    return F.floor(minute / F.lit(slot_minutes)).cast("int")


def slot_label(slot: Column | str, slot_minutes: int = 10) -> Column:
    """``HH:mm`` text of a slot's start."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    start = slot * F.lit(slot_minutes)
    return F.format_string("%02d:%02d", F.floor(start / 60).cast("int"), (start % 60).cast("int"))


def grid_labels(slot_minutes: int = 10) -> list[str]:
    """The day's slot labels in time order, ``00:00`` to ``23:50`` for 10 minutes."""
    n = slots_per_day(slot_minutes)
    return [f"{(i * slot_minutes) // 60:02d}:{(i * slot_minutes) % 60:02d}" for i in range(n)]
