"""Array expressions over a day's slot values.

Sums are a left fold in slot order, so a day's mean is the same number
whichever way the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_sum(values: Column) -> Column:
    """Left-to-right sum of the non-NULL elements; NULL when there are none."""
    present = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x))


def present_count(values: Column) -> Column:
    """Number of non-NULL elements."""
    return F.size(F.filter(values, lambda x: x.isNotNull())).cast("int")


def fold_mean(values: Column) -> Column:
    """Sum of the non-NULL elements over their count; NULL when there are none."""
    return F.try_divide(fold_sum(values), present_count(values))


def filled_with(values: Column, default: Column) -> Column:
    """``values`` with ``default`` in place of NULL elements; ``default`` is bound once, not evaluated per element."""
    return F.transform(F.array(default), lambda d: F.transform(values, lambda v: F.coalesce(v, d)))[0]


def values_from_entries(entries: Column, n_slots: int) -> Column:
    """Dense array of ``n_slots`` values from an array of ``struct(slot, value)``; NULL where absent.

    Everything inside a lambda is evaluated for every element, so the map is
    bound as the one element of an outer array and built once.
    """
    slots = F.sequence(F.lit(0), F.lit(n_slots - 1))
    return F.transform(F.array(F.map_from_entries(entries)), lambda m: F.transform(slots, lambda i: F.try_element_at(m, i)))[0]


def values_from_label_map(label_map: Column, labels: list[str]) -> Column:
    """Dense array from a map of ``HH:mm`` label to value, in grid order; other keys are ignored."""
    grid = F.array(*[F.lit(label) for label in labels])
    return F.transform(grid, lambda k: F.try_element_at(label_map, k))


def median_of(values: Column) -> Column:
    """Median of the elements, the mean of the middle two for an even count; NULL when there are none."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda i: F.try_element_at(ordered, F.greatest(F.lit(1), F.floor(i)).cast("int"))
    return (middle((n + 1) / 2) + middle((n + 2) / 2)) / 2
