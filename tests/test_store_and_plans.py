"""The versioned store, merges, and what the physical plans read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from metergrid.operators.tuning import dense_index
from metergrid.plans import feed
from metergrid.sources.labelled_lines import read_labelled_csv


def test_flagship_plan_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    plan = feed.daily_next_mean(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "source_file" not in read_schema and "received_at" not in read_schema


def test_filter_reaches_the_scan(spark, sf001):
    plan = feed.filter_sensor(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sensor), EqualTo(sensor,DG2093511)]" in plan


def test_every_row_gets_one_dense_index(spark):
    rows = spark.range(60_000, numPartitions=7).select(F.col("id").cast("string").alias("sensor"), F.lit(dt.date(2025, 1, 6)).alias("day"), F.array_repeat(F.rand(1), 144).alias("features"))
    found = dense_index(rows, seed=3).agg(F.count("idx"), F.count_distinct("idx"), F.min("idx"), F.max("idx")).first()
    assert tuple(found) == (60_000, 60_000, 0, 59_999)
