"""A forecast of the holders who will make no successful payment in the coming months.

A logistic model learns from the last full period: holders are described by what was known
before it, and labelled by what they did in it. The same description as of today gives the
scores, so nothing from today on can influence them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dashboard import is_success

RECENT_DAYS = (30, 90, 365)
FEATURES = ["successes", *[f"successes_{d}" for d in RECENT_DAYS], "attempts", "spend", "silence", "age", "tenure"]
REGULARISATION = 0.001


def _day(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def months_later(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` after that of ``day``."""
    month = day.year * 12 + day.month - 1 + months
    return dt.date(month // 12, month % 12 + 1, 1)


def holder_features(holders: DataFrame, payments: DataFrame, today: dt.date) -> DataFrame:
    """One row per holder: what its payments before ``today`` and its profile say.

    Payments are reduced to one row per holder before they meet the profiles.
    """
    day = F.to_date("transaction_date")
    ago = F.datediff(_day(today), day)
    known = payments.filter(day < _day(today)).groupBy("customer_id").agg(
        F.count_if(is_success()).alias("successes"),
        *[F.count_if(is_success() & (ago <= d)).alias(f"successes_{d}") for d in RECENT_DAYS],
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(is_success(), F.col("amount"))).cast("double").alias("spend"),
        F.min(F.when(is_success(), ago)).alias("silence"))
    tenure = F.greatest(F.datediff(_day(today), F.col("customer_since")), F.lit(0))
    joined = holders.select("customer_id", "age", tenure.alias("tenure")).join(known, "customer_id", "left")
    # A holder without a success has been silent since the account was opened.
    silence = F.coalesce("silence", "tenure")
    values = {c: F.coalesce(silence if c == "silence" else F.col(c), F.lit(0)).cast("double") for c in FEATURES}
    return joined.select("customer_id", *[(v if c == "age" else F.log1p(v)).alias(c) for c, v in values.items()])


def with_dormancy(holders: DataFrame, payments: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Add ``dormant``: the holder has no successful payment in the ``months`` from ``start`` on."""
    day = F.to_date("transaction_date")
    active = payments.filter(is_success() & (day >= _day(start)) & (day < _day(months_later(start, months)))).select("customer_id").distinct()
    return holders.join(active.withColumn("active", F.lit(True)), "customer_id", "left").withColumn("dormant", F.isnull("active")).drop("active")


def dormancy_scores(holders: DataFrame, payments: DataFrame, today: dt.date, months: int = 3) -> DataFrame:
    """``customer_id`` and ``dormancy_score`` (0 to 1) of every holder, from payments before ``today``.

    An empty holders table gives an empty result.
    """
    past = months_later(today, -months)
    known = with_dormancy(holder_features(holders, payments, past), payments, past, months)
    if known.isEmpty():
        return holders.select("customer_id", F.lit(0.0).alias("dormancy_score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=REGULARISATION),
    ]).fit(known.withColumn("label", F.col("dormant").cast("double")))
    # The model is a weighted sum, so plain columns give the scores, and the result needs no fitted objects.
    logistic = model.stages[-1]
    weighted = [F.lit(float(w)) * F.col(c) for c, w in zip(FEATURES, logistic.coefficients)]
    margin = sum(weighted, F.lit(float(logistic.intercept)))
    return holder_features(holders, payments, today).select("customer_id", (1 / (1 + F.exp(-margin))).alias("dormancy_score"))
