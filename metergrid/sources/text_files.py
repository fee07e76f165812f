"""Text files as tables of lines that know their file and their place in it."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def unescaped(name: Column) -> Column:
    """A file or folder name without ``%XX`` escapes; names that are not escaped stay as they are."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def file_name_below(root: str) -> Column:
    """The current file's path below ``root``, an absolute path or URI.

    A folder ``file_name=<name>``, as a table partitioned by that column has, gives the name it stands for.
    """
    folder = urlparse(root).path.rstrip("/") + "/"
    path = unescaped(F.col("_metadata.file_path"))
    below = F.substring(path, F.instr(path, F.lit(folder)) + len(folder), F.length(path))
    named = F.regexp_extract(below, r"^file_name=([^/]+)/[^/]+$", 1)
    return F.when(named != "", unescaped(named)).otherwise(below)


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of all text files below ``root``: file_name and line, without line end."""
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    return files.select(file_name_below(root).alias("file_name"), F.rtrim("value", F.lit("\r")).alias("line"))


def numbered_lines(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Every line of all text files below ``root`` with its number: file_name, line_no (from 1), line.

    Large files are read in blocks by several tasks.  Lines are first stored under ``out_dir`` with
    their block and their order in it; a line's number is its place in the block after
    the lines of all earlier blocks of its file.  Only the blocks' line counts are sorted.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root)
    block = F.col("_metadata.file_block_start").alias("block")
    placed = files.select(file_name_below(root).alias("file_name"), block, F.monotonically_increasing_id().alias("place"), F.rtrim("value", F.lit("\r")).alias("line"))
    placed.write.parquet(out_dir)
    placed = spark.read.schema(placed.schema).parquet(out_dir)
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block")) - F.col("lines")
    starts = blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
