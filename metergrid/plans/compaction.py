"""Compaction of a table that streaming upserts append to.

Changes are appended as ordinary Parquet files under ``<root>/changes``.  A compaction folds the files
it finds into a new version of ``<root>/compacted``, which also names these files.  Readers
take the latest version and the changes in all other files.  So they switch in one step, and
changes appended while a compaction runs stay in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metergrid.operators.changes import folded, tagged, untagged
from metergrid.sources.store import VersionedTable
from metergrid.sources.tables import read_table
from metergrid.workspace import run_dir


def append_changes(changes: DataFrame, root: str) -> None:
    """Adds changes to the table at ``root``, as each micro-batch of a stream does."""
    changes.write.mode("append").parquet(f"{root}/changes")


def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, str | None]:
    """Tagged rows not folded with each other yet, the names of the change files they come from, and the latest version."""
    table = VersionedTable(spark, f"{root}/compacted")
    version = table.latest_version()
    # The files are listed here, once: later appends belong to the next compaction.
    changes = spark.read.parquet(f"{root}/changes").withColumn("file", F.col("_metadata.file_name"))
    files = changes.select("file").distinct()
    if version is None:
        return tagged(changes), files, None
    base = table.read(version)
    done = base.where(F.col("row_key").isNull()).select("file")
    new = tagged(changes.join(done, "file", "left_anti"))
    return base.where(F.col("row_key").isNotNull()).drop("file").unionByName(new), files, version


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root`` as one row per row key, whether or not it has been compacted."""
    return untagged(folded(_current(spark, root)[0]))


def compact(spark: SparkSession, root: str) -> None:
    """Folds all changes appended so far into the table's next version.

    Raises an error if another compaction has finished in the meantime; nothing is lost then.
    """
    rows, files, version = _current(spark, root)
    VersionedTable(spark, f"{root}/compacted").write(folded(rows).unionByName(files, allowMissingColumns=True), base=version)


def store_compaction(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The dataset's change log of the sensor-day store, compacted to one row per row key."""
    root = root or run_dir(spark, "store_compaction")
    append_changes(read_table(spark, tables_dir, "store_changes"), root)
    compact(spark, root)
    return read_compacted(spark, root)
