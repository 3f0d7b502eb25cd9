"""Saved-view jobs: every dashboard report for all saved views in one run.

The clean tables are materialised once per job, the payments with their holder's city
(each view report reads them in several branches), and the views' signature mapping is built once per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import insights, views
from .common import clean_tables, clean_tables_with_city, sources, store


def _inputs(spark: SparkSession, source_dir: str, materialize: bool = True):
    holders, payments = clean_tables(spark, source_dir, materialize=materialize)
    return sources(spark, source_dir).saved_views(), holders, payments


def _scope(spark: SparkSession, source_dir: str) -> views.ViewScope:
    return views.ViewScope(sources(spark, source_dir).saved_views(), *clean_tables_with_city(spark, source_dir))


def view_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.view_payments(_scope(spark, source_dir))


def branch_options_for_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.branch_options_for_cities(*_inputs(spark, source_dir, materialize=False))


def view_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.view_kpis(_scope(spark, source_dir))


def view_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.view_breakdowns(_scope(spark, source_dir))


def view_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.view_top_customers(_scope(spark, source_dir))


def view_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.view_segment_summary(_scope(spark, source_dir))


def view_city_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    saved, holders, _ = _inputs(spark, source_dir, materialize=False)
    return views.view_city_distribution(saved, holders)


def view_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insight cards of every saved view, built from the per-view reports."""
    scope, st = _scope(spark, source_dir), store(spark)
    scope.store_aggregates(lambda name, table: st.read_path(st.write(f"intermediate/{name}", table), table.schema))
    kpis = views.view_kpis(scope)
    breakdowns = views.breakdowns_from_cube(scope.cube())
    seg = views.view_segment_summary(scope)
    cities = views.view_city_distribution(scope.views, scope.holders).select(
        "view_id", "city", F.col("total_customers").alias("city_customers")
    )
    facts = insights.insight_facts(kpis, breakdowns, seg, cities, key="view_id")
    return insights.render_insights(facts, kpis, key="view_id")
