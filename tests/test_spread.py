"""The work per group and per value does not grow with the feed or with the values beside it."""

import pytest
from pyspark.sql import functions as F

from metergrid.functions.arrays import filled_with, values_from_entries
from metergrid.operators import cells as C
from metergrid.operators import loads as L
from metergrid.operators import profiles as P
from metergrid.operators import quality as Q
from metergrid.operators.spread import spread

FEED = "reading_id bigint, sensor string, ts timestamp_ntz, value double, source_file string, received_at timestamp_ntz"


def plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_partitions_grow_with_the_rows(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") % 100)
    parts = spread(rows, "key", each=20).withColumn("part", F.spark_partition_id())
    assert parts.rdd.getNumPartitions() == 50 and parts.count() == 1000
    assert parts.groupBy("key").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("grouped", [Q.dedup_readings, Q.hot_slot_load, Q.source_file_summary, C.latest_reading])
def test_rows_are_spread_before_they_are_grouped(spark, tmp_path, capsys, grouped):
    spark.createDataFrame([], FEED).write.parquet(str(tmp_path / "feed"))
    plan = plan_of(grouped(spark.read.parquet(str(tmp_path / "feed"))), capsys)
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_a_day_is_looked_up_in_one_map(spark, tmp_path, capsys):
    spark.createDataFrame([([(2, 5.0), (0, 1.0)],)], "e array<struct<slot int, value double>>").write.parquet(str(tmp_path / "e"))
    days = spark.read.parquet(str(tmp_path / "e")).select(values_from_entries(F.col("e"), 4).alias("v"))
    assert days.first().v == [1.0, None, 5.0, None]
    plan = plan_of(days, capsys)
    assert plan.index("map_from_entries") < plan.index("lambdafunction")


def test_a_default_is_evaluated_once_for_all_values(spark, tmp_path, capsys):
    spark.createDataFrame([([1.0, None], -3.0), (None, 1.0)], "v array<double>, d double").write.parquet(str(tmp_path / "v"))
    days = spark.read.parquet(str(tmp_path / "v")).select(filled_with(F.col("v"), F.abs("d")).alias("v"))
    assert {str(r.v) for r in days.collect()} == {"[1.0, 3.0]", "None"}
    plan = plan_of(days, capsys)
    assert plan.index("abs(") < plan.index("lambdafunction")


def test_days_are_built_once_for_the_peaks_and_the_shares(spark, capsys):
    feed = spark.range(288).selectExpr("id AS reading_id", "'DG1' AS sensor", "timestamp_ntz'2025-01-06 00:00' + make_dt_interval(0, 0, int(id) * 10) AS ts", "double(id) AS value")
    found = L.peak_load_shares(feed)
    assert sorted(r.load for r in found.collect()) == [143.0, 287.0]
    assert "collect_list" not in plan_of(found, capsys)


def test_slots_of_a_day_are_ordered_without_a_call_per_comparison(spark, tmp_path, capsys):
    cells = [("DG1", 2, 1e16), ("DG1", 0, 1.0), ("DG1", 1, -1e16)]
    spark.createDataFrame(cells, "sensor string, slot int, value double").selectExpr("*", "date'2025-01-06' AS day").write.parquet(str(tmp_path / "c"))
    means = P.daily_mean(spark.read.parquet(str(tmp_path / "c")))
    assert means.first().total == (1.0 - 1e16) + 1e16
    means.explain(extended=True)
    plan = capsys.readouterr().out
    assert "sort_array(" in plan and "array_sort(" not in plan
