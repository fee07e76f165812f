"""Legacy labelled files, one per meter under ``labels/<sensor>/``.

Each line is ``yyyy-MM-dd``, the day's 144 values, then the next day's mean.
A file's last line has no label; a line that lost a value reads, positionally,
with its label as its last value and no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metergrid.functions.parsing import field, parse_date, parse_decimal, split_fields
from metergrid.sources.text_files import unescaped

WIDTH = 144


def sensor_from_path(file_name: str = "file_name") -> F.Column:
    """The meter that the file's folder names: ``labels/DG1/part-00000`` and ``labels/sensor=DG1/part-00000`` give ``DG1``.

    Signs that a folder ``sensor=`` has escaped are restored.
    """
    written = F.regexp_extract(F.col(file_name), r"(?:^|/)sensor=([^/]+)/[^/]*$", 1)
    return F.when(written != "", unescaped(written)).otherwise(F.regexp_extract(F.col(file_name), r"(?:^|/)([^/]+)/[^/]*$", 1))


def read_labelled_csv(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per line: sensor, day, values, next_mean, file_name, line_no.

    With exactly ``width + 2`` fields the last is the label; otherwise every
    field after the date is a value and the label is NULL.  Non-numeric fields
    are NULL.
    """
    fields = split_fields("line")
    n = F.size(fields)
    labelled = n == width + 2
    values = F.when(labelled, F.slice(fields, 2, width)).otherwise(
        F.slice(fields, 2, F.greatest(n - 1, F.lit(0)))
    )
    label = F.when(labelled, parse_decimal(field(fields, width + 2)))
    return lines.select(
        sensor_from_path().alias("sensor"),
        parse_date(field(fields, 1)).alias("day"),
        F.transform(values, parse_decimal).alias("values"),
        label.alias("next_mean"),
        "file_name",
        "line_no",
    )


def drop_unlabelled(labelled: DataFrame) -> DataFrame:
    """Rows that carry a next-day label: the forecasting training rows."""
    return labelled.where(F.col("next_mean").isNotNull())


def training_rows(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Lines with exactly ``width + 2`` fields, all numeric: sensor, day, values, label, line_no.

    These are the rows every forecasting job learns from.
    """
    parsed = read_labelled_csv(lines, width)
    return parsed.where(
        F.col("day").isNotNull()
        & F.col("next_mean").isNotNull()
        & (F.size("values") == width)
        & F.forall("values", lambda x: x.isNotNull())
    ).select("sensor", "day", "values", F.col("next_mean").alias("label"), "file_name", "line_no")


def last_unlabelled_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each file's last line when it has exactly ``width + 1`` numeric fields: sensor, day, values.

    These are the days to forecast from.  The last line per file is found by a
    grouped ``max_by``, so each group is one file's line numbers.
    """
    last = lines.groupBy("file_name").agg(F.max_by("line", "line_no").alias("line"))
    fields = split_fields("line")
    return (
        last.select(
            sensor_from_path().alias("sensor"),
            parse_date(field(fields, 1)).alias("day"),
            F.transform(F.slice(fields, 2, width), parse_decimal).alias("values"),
            F.size(fields).alias("n_fields"),
        )
        .where(
            (F.col("n_fields") == width + 1)
            & F.col("day").isNotNull()
            & F.forall("values", lambda x: x.isNotNull())
        )
        .select("sensor", "day", "values")
    )
