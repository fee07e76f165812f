"""Jobs over tables without rows return no rows, with their usual columns."""

import pytest

from metergrid.plans import extracts, feed, forecast, labelled, models
from metergrid.testing import TABLES

JOBS = {
    labelled.minmax_scale: "sensor day features label_scaled",
    extracts.kmeans_fit: "cluster centre size cost",
    extracts.cluster_day_shapes: "sensor day cluster",
    extracts.choose_cluster_count: "k centres cost silhouette chosen",
    forecast.cluster_from_readings: "sensor day cluster",
    forecast.backtest_forecast: "sensor day fold actual same_as_today forecast",
    feed.fill_short_gaps: "sensor day values observed filled",
    feed.unusual_days: "sensor day n deviation usual unusual",
    models.forest_tuned: "sensor day actual forest_raw forest_scaled",
    models.neural_net_regress: "sensor day actual net_raw net_scaled",
    models.compare_forecast_models: "sensor day actual net_raw net_scaled forest_raw forest_scaled",
    models.compare_models_quick: "sensor day actual training_mean forest net_scaled training_mean_error forest_error net_scaled_error",
}


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_rows(spark, empty_dir, job):
    found = job(spark, empty_dir)
    assert found.columns == JOBS[job].split() and found.count() == 0
