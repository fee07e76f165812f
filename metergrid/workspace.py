"""Where jobs write their outputs.

Jobs that write tables, CSV files or streaming checkpoints need a folder that
every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
jobs read that setting from the session and never fall back to a local
temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's persistent outputs (stores, stream state)."""
    return f"{shared_dir(spark)}/metergrid/{job}"


def new_run_id() -> str:
    """A sortable id that is unique per run: UTC time, then a random suffix."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{job_dir(spark, job)}/runs/{new_run_id()}"
