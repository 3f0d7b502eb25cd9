"""Data-driven holder groups: k-means on spend, frequency and recency.

An alternative to the fixed segment thresholds: features are log spend, log
frequency and days since the last successful payment (holders without one get
the longest possible gap), standardised, then clustered with Spark ML's
distributed k-means. Clusters are numbered by descending mean spend so the
numbering is stable across runs on the same data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_spend", "log_frequency", "recency_days")


def clustering_features(segments: DataFrame, as_of, first) -> DataFrame:
    """Per holder: the three features, from the output of customer_segments.

    ``as_of`` and ``first`` are the latest and earliest last-success times of the
    fitting population; recency is measured from ``as_of``.
    """
    as_of_day = F.lit(as_of.date().isoformat() if as_of else None).cast("date")
    first_day = F.lit(first.date().isoformat() if first else None).cast("date")
    gap = F.datediff(as_of_day, F.to_date("last_active"))
    longest = F.datediff(as_of_day, first_day) + 1
    return segments.select(
        "customer_id", "segment", "total_spend", "frequency",
        F.log1p("total_spend").alias("log_spend"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.coalesce(gap, longest, F.lit(0)).cast("double").alias("recency_days"),
    )


class SpendClusters:
    """A fitted clustering: the feature pipeline plus the cluster renumbering."""

    def __init__(self, model, numbering: dict[int, int], as_of, first):
        self.model = model
        self.numbering = numbering
        self.as_of = as_of
        self.first = first

    def assign(self, segments: DataFrame) -> DataFrame:
        """(customer_id, cluster, total_spend, frequency, recency_days, segment)."""
        assigned = self.model.transform(clustering_features(segments, self.as_of, self.first))
        cluster = F.lit(None).cast("int")
        for raw, number in self.numbering.items():
            cluster = F.when(F.col("raw_cluster") == raw, F.lit(number)).otherwise(cluster)
        return assigned.select(
            "customer_id", cluster.alias("cluster"), "total_spend", "frequency", "recency_days", "segment"
        )


def fit_spend_clusters(segments: DataFrame, k: int = 4, seed: int = 7) -> SpendClusters:
    """Fit standardisation and k-means on the holders' features."""
    bounds = segments.agg(F.max("last_active"), F.min("last_active")).first()
    features = clustering_features(segments, bounds[0], bounds[1])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="raw_cluster"),
    ])
    # k-means passes over its input once per iteration: keep the (small, per-holder)
    # features cached so cleaning and aggregation run once, not once per iteration.
    features = features.persist()
    try:
        model = pipeline.fit(features)
        # Number clusters 1..k by descending mean spend (a k-row aggregate).
        means = (
            model.transform(features).groupBy("raw_cluster").agg(F.avg("total_spend").alias("mean_spend"))
            .orderBy(F.desc("mean_spend"), "raw_cluster").collect()
        )
    finally:
        features.unpersist()
    numbering = {r["raw_cluster"]: i for i, r in enumerate(means, start=1)}
    return SpendClusters(model, numbering, bounds[0], bounds[1])


def learned_spend_clusters(segments: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Fit on all holders and assign each of them a cluster."""
    return fit_spend_clusters(segments, k, seed).assign(segments)
