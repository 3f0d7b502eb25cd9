"""The dormancy forecast: ranking quality, and no knowledge of the period that it forecasts."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from table_checks import DATA_ROOT, SMALL, rows_of
from ledgerlens.operators import dormancy
from ledgerlens.plans import forecasts
from ledgerlens.plans.common import clean_tables


def ranking(scores: np.ndarray, dormant: np.ndarray) -> float:
    """Share of pairs in which the dormant holder scores higher, equal scores counting half."""
    low, high = np.sort(scores[~dormant]), scores[dormant]
    return float((np.searchsorted(low, high, "left") + np.searchsorted(low, high, "right")).mean() / 2 / len(low))


def test_forecast_ranks_at_least_as_well_as_frequency(spark):
    folder = os.path.join(DATA_ROOT, "sf0.1")
    _, payments = clean_tables(spark, folder)
    counts = payments.where("transaction_status = 'Success' AND transaction_date < '2026-07-01'").groupBy("customer_id").count()
    rows = forecasts.dormancy_forecast(spark, folder).join(counts, "customer_id", "left").toPandas()
    dormant = rows["dormant"].to_numpy(dtype=bool)
    assert rows["dormancy_score"].between(0, 1).all() and min(dormant.sum(), (~dormant).sum()) > 1000
    assert ranking(rows["dormancy_score"].to_numpy(), dormant) >= ranking(-rows["count"].fillna(0).to_numpy(), dormant) - 0.02


def test_later_payments_change_no_score(spark):
    holders, payments = clean_tables(spark, SMALL, materialize=True)
    before = dormancy.dormancy_scores(holders, payments.filter(F.col("transaction_date") < "2026-07-01"), forecasts.QUARTER)
    assert rows_of(before) == rows_of(dormancy.dormancy_scores(holders, payments, forecasts.QUARTER))
    assert dormancy.dormancy_scores(holders.limit(0), payments, forecasts.QUARTER).count() == 0


def test_scores_need_no_fitted_objects(spark):
    holders, payments = clean_tables(spark, SMALL, materialize=True)
    scores = dormancy.dormancy_scores(holders, payments, forecasts.QUARTER)
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert all(0 <= r.dormancy_score <= 1 for r in scores.collect())
