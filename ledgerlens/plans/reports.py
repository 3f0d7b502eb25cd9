"""Report jobs: each reads the landing folder, cleans, and returns one report.

Every function takes (spark, source_dir) and returns a lazy DataFrame; nothing is
collected. They are what a scheduler or notebook calls; the operators they use
take DataFrames and can be pointed at stored clean tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import branch_plan, campaigns, dashboard, hotspots, insights, segments, sql_reports, trends, views
from ..operators.cleaning import stage_payments, holder_keys, REASON
from ..operators.joins import join_holders
from .common import clean_tables, sources


def _sql(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        holders, payments = clean_tables(spark, source_dir)
        return sql_reports.run_report(spark, name, holders, payments)

    job.__name__ = name
    job.__doc__ = f"SQL report '{name}' over the clean tables."
    return job


total_success_value = _sql("total_success_value")
transaction_count = _sql("transaction_count")
success_count = _sql("success_count")
failed_count = _sql("failed_count")
avg_success_value = _sql("avg_success_value")
monthly_trend_sql = _sql("monthly_trend_sql")
type_success_report = _sql("type_success_report")
branch_success_report = _sql("branch_success_report")
top_spenders_sql = _sql("top_spenders_sql")
customer_activity = _sql("customer_activity")
active_inactive_customers = _sql("active_inactive_customers")
channel_failure_rates = _sql("channel_failure_rates")
channel_distribution = _sql("channel_distribution")
city_account_mix = _sql("city_account_mix")


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.kpi_summary(*clean_tables(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.monthly_trend(clean_tables(spark, source_dir)[1])


def type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.type_breakdown(clean_tables(spark, source_dir)[1])


def channel_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.channel_breakdown(clean_tables(spark, source_dir)[1])


def status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.status_breakdown(clean_tables(spark, source_dir)[1])


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.branch_performance(clean_tables(spark, source_dir)[1])


def city_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.city_distribution(clean_tables(spark, source_dir)[0])


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_customers(*clean_tables(spark, source_dir), top_n=10)


def top_customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_customers_by_city(*clean_tables(spark, source_dir), top_n=5)


def inr_amount_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.inr_amounts(clean_tables(spark, source_dir)[1])


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.customer_segments(*clean_tables(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_summary(segments.customer_segments(*clean_tables(spark, source_dir)))


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_transitions(*clean_tables(spark, source_dir))


def dormant_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.dormant_holders(*clean_tables(spark, source_dir))


def spend_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    holders, payments = clean_tables(spark, source_dir, materialize=True)
    return trends.spend_concentration(segments.customer_segments(holders, payments))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.retention_cohorts(clean_tables(spark, source_dir)[1])


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.monthly_active_customers(clean_tables(spark, source_dir)[1])


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.approx_monthly_active_customers(clean_tables(spark, source_dir)[1])


def amount_quantiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.amount_quantiles_by_type(clean_tables(spark, source_dir)[1])


def month_over_month_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.month_over_month_value(clean_tables(spark, source_dir)[1])


def customer_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customer_monthly_spend(clean_tables(spark, source_dir)[1])


def city_branch_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.city_branch_value(*clean_tables(spark, source_dir))


def activity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    holders, payments = clean_tables(spark, source_dir)
    return trends.activity_distribution(sql_reports.run_report(spark, "customer_activity", holders, payments))


def daily_channel_failure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.daily_channel_failure_alerts(clean_tables(spark, source_dir)[1])


def failure_follow_up(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.failure_follow_up(clean_tables(spark, source_dir)[1])


def _payments_with_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean payments with the arrival time of the raw row kept for them."""
    src = sources(spark, source_dir)
    holders, _ = clean_tables(spark, source_dir)
    passed = stage_payments(src.raw_payments()).filter(F.col(REASON).isNull())
    return join_holders(passed, holder_keys(holders), "left_semi").select("transaction_date", "channel", "received_at")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.late_arrival_report(_payments_with_arrival(spark, source_dir))


def late_arrival_report_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late arrivals per day and channel, to tune the stream delay of each channel."""
    return trends.late_arrival_report(_payments_with_arrival(spark, source_dir), by=("channel",))


def failure_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where payments fail more often than any wider selection explains."""
    return hotspots.failure_hotspots(*clean_tables(spark, source_dir))


def branch_resource_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash and counter capacity that each branch needs per weekday."""
    return branch_plan.branch_resource_plan(clean_tables(spark, source_dir)[1])


def reengagement_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders for a re-engagement campaign, a tenth of each kind held back as controls."""
    holders, payments = clean_tables(spark, source_dir, materialize=True)
    return campaigns.reengagement_campaign(segments.customer_segments(holders, payments), payments)


# -- insights -----------------------------------------------------------------

SCOPE = "scope"


def _global_inputs(holders: DataFrame, payments: DataFrame):
    """Per-scope inputs of the insight builder for the single scope 'all'."""
    scope = F.lit("all").alias(SCOPE)
    kpis = dashboard.kpi_summary(holders, payments).select(scope, "*")
    cube = payments.groupBy(
        F.to_date("transaction_date").alias("day"), *views.BREAKDOWN_DIMENSIONS[1:]
    ).agg(*views.cube_aggs()).select(scope, "*")
    breakdowns = views.breakdowns_from_cube(cube, key=SCOPE)
    seg = segments.segment_summary(segments.customer_segments(holders, payments)).select(scope, "*")
    cities = holders.groupBy("city").agg(F.count(F.lit(1)).alias("city_customers")).select(scope, "*")
    return kpis, breakdowns, seg, cities


def insight_facts_of(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """The insight facts of two clean tables."""
    return insights.insight_facts(*_global_inputs(holders, payments), key=SCOPE).drop(SCOPE)


def insight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return insight_facts_of(*clean_tables(spark, source_dir, materialize=True))


def business_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    kpis, breakdowns, seg, cities = _global_inputs(*clean_tables(spark, source_dir, materialize=True))
    facts = insights.insight_facts(kpis, breakdowns, seg, cities, key=SCOPE)
    return insights.render_insights(facts, kpis, key=SCOPE).drop(SCOPE)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.filter_options(*clean_tables(spark, source_dir))


def date_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.date_extent(clean_tables(spark, source_dir)[1])
