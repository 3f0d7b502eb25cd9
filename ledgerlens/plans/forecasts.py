"""Forecast jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import dormancy
from .common import clean_tables

#: First day of the quarter that is forecast.
QUARTER = dt.date(2026, 7, 1)


def dormancy_forecast(spark: SparkSession, source_dir: str, quarter: dt.date = QUARTER) -> DataFrame:
    """Every holder's chance of making no successful payment in the quarter, and whether it came true."""
    holders, payments = clean_tables(spark, source_dir, materialize=True)
    scores = dormancy.dormancy_scores(holders, payments, quarter)
    return dormancy.with_dormancy(scores, payments, quarter, months=3)
