"""Learned holder clusters job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clusters, segments
from .common import clean_tables


def learned_spend_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    holders, payments = clean_tables(spark, source_dir, materialize=True)
    return clusters.learned_spend_clusters(segments.customer_segments(holders, payments))
