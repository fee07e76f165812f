"""Column expressions shared by the operators; all run inside the JVM."""

from metergrid.functions.arrays import fold_mean, fold_sum, present_count, values_from_entries, values_from_label_map
from metergrid.functions.parsing import DATE_RE, DATETIME_RE, DECIMAL_RE, field, parse_date, parse_decimal, parse_minute_timestamp, split_fields
from metergrid.functions.slots import grid_labels, slot_label, slot_of, slots_per_day

__all__ = [
    "DATE_RE",
    "DATETIME_RE",
    "DECIMAL_RE",
    "field",
    "fold_mean",
    "fold_sum",
    "grid_labels",
    "parse_date",
    "parse_decimal",
    "parse_minute_timestamp",
    "present_count",
    "slot_label",
    "slot_of",
    "slots_per_day",
    "split_fields",
    "values_from_entries",
    "values_from_label_map",
]
