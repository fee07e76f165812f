"""Load analysis against reference SQL and hand-made cases."""

import datetime as dt

import pytest

from metergrid.operators import loads as L
from metergrid.plans import loads
from metergrid.plans.sql import load
from metergrid.testing import compare

DAY = dt.date(2025, 1, 6)
READINGS = "reading_id long, sensor string, ts timestamp_ntz, value double, received_at timestamp_ntz"


@pytest.mark.parametrize("name", ["level_shifts", "peak_load_shares", "daily_mean_revisions", "reconcile_sources"])
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    for folder in (sf001, odd_dir):
        # Means of two-decimal values are often halfway between numbers of fewer digits.
        assert compare(getattr(loads, name)(spark, folder), load(name), folder, digits=9) == []


def test_a_lasting_shift_is_found(spark):
    levels = {"up": [5.0] * 9 + [8.0] * 11, "flat": [0.1] * 14, "short": [1.0] * 13}
    cells = [(s, DAY + dt.timedelta(2 * i), slot, v) for s, days in levels.items() for i, v in enumerate(days) for slot in range(3)]
    found = {r.sensor: tuple(r)[1:] for r in L.level_shifts(spark.createDataFrame(cells, "sensor string, day date, slot int, value double")).collect()}
    assert found == {"up": (DAY + dt.timedelta(18), pytest.approx(5), pytest.approx(8), pytest.approx(1)), "flat": (DAY + dt.timedelta(14), 0.1, 0.1, 0)}


def test_a_late_correction_unsettles_the_days_before_it(spark):
    at = dt.datetime(2025, 1, 6, 12)
    late = lambda days: at + dt.timedelta(days)
    rows = [(1, "a", at, 10.0, late(0)), (2, "a", at + dt.timedelta(hours=1), 20.0, late(2)), (3, "a", at, 30.0, late(9)), (3, "a", at, 30.0, late(9))]
    found = L.daily_mean_revisions(spark.createDataFrame(rows, READINGS)).orderBy("wait").collect()
    assert [(r.wait, r.n, r.day_mean, r.settled) for r in found] == [(w, 1 + (w > 1), 10.0 + 5 * (w > 1), False) for w in range(8)]
    assert all(r.settled == (r.wait > 1) for r in L.daily_mean_revisions(spark.createDataFrame(rows[:2], READINGS)).collect())


def test_shares_of_a_peak_add_up(spark):
    at = dt.datetime(2025, 1, 6)
    rows = [(1, "dg1 ", at, 30.0, at), (2, "DG1", at + dt.timedelta(minutes=10), 10.0, at), (3, "DG2", at, 20.0, at), (4, "DG2", at, 5000.0, at)]
    found = {r.sensor: tuple(r)[2:] for r in L.peak_load_shares(spark.createDataFrame(rows, READINGS)).collect()}
    assert found == {"DG1": ("00:00", 30, 0.6, 30), "DG2": ("00:00", 20, 0.4, 20)}
