"""Reports against their DuckDB statements, cross-report invariants, empty inputs."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from table_checks import SMALL, assert_same_rows, duck, duck_rows, rows_of
from ledgerlens import schemas
from ledgerlens.operators import branch_plan, cleaning_sql, dashboard, hotspots, insights, segments, sql_reports, trends
from ledgerlens.plans import reports, saved_views
from ledgerlens.plans.common import clean_tables

W = cleaning_sql.CLEAN_TABLES_SQL

ORACLES = {
    **{name: (getattr(reports, name), sql) for name, sql in sql_reports.REPORTS_DUCKDB.items()},
    "kpi_summary": (reports.kpi_summary, dashboard.KPI_SUMMARY_DUCKDB),
    "monthly_trend": (reports.monthly_trend, dashboard.MONTHLY_TREND_DUCKDB),
    "type_breakdown": (reports.type_breakdown, dashboard.TYPE_BREAKDOWN_DUCKDB),
    "channel_breakdown": (reports.channel_breakdown, dashboard.CHANNEL_BREAKDOWN_DUCKDB),
    "status_breakdown": (reports.status_breakdown, dashboard.STATUS_BREAKDOWN_DUCKDB),
    "branch_performance": (reports.branch_performance, dashboard.BRANCH_PERFORMANCE_DUCKDB),
    "city_distribution": (reports.city_distribution, dashboard.CITY_DISTRIBUTION_DUCKDB),
    "top_customers_by_city": (reports.top_customers_by_city, dashboard.TOP_CUSTOMERS_BY_CITY_DUCKDB),
    "filter_options": (reports.filter_options, dashboard.FILTER_OPTIONS_DUCKDB),
    "date_extent": (reports.date_extent, dashboard.DATE_EXTENT_DUCKDB),
    "customer_segments": (reports.customer_segments, segments.CUSTOMER_SEGMENTS_DUCKDB),
    "segment_summary": (reports.segment_summary, segments.SEGMENT_SUMMARY_DUCKDB),
    "dormant_holders": (reports.dormant_holders, segments.DORMANT_HOLDERS_DUCKDB),
    "monthly_active_customers": (reports.monthly_active_customers, trends.MONTHLY_ACTIVE_CUSTOMERS_DUCKDB),
    "customer_monthly_spend": (reports.customer_monthly_spend, trends.CUSTOMER_MONTHLY_SPEND_DUCKDB),
    "retention_cohorts": (reports.retention_cohorts, trends.RETENTION_COHORTS_DUCKDB),
    "daily_channel_failure_alerts": (reports.daily_channel_failure_alerts, trends.DAILY_CHANNEL_FAILURE_ALERTS_DUCKDB),
    "city_branch_value": (reports.city_branch_value, trends.CITY_BRANCH_VALUE_DUCKDB),
    "activity_distribution": (reports.activity_distribution, trends.ACTIVITY_DISTRIBUTION_DUCKDB),
    "month_over_month_value": (reports.month_over_month_value, trends.MONTH_OVER_MONTH_VALUE_DUCKDB),
    "late_arrival_report": (reports.late_arrival_report, trends.LATE_ARRIVAL_REPORT_DUCKDB),
    "late_arrival_report_by_channel": (reports.late_arrival_report_by_channel, trends.LATE_ARRIVAL_REPORT_BY_CHANNEL_DUCKDB),
    "branch_resource_plan": (reports.branch_resource_plan, branch_plan.BRANCH_RESOURCE_PLAN_DUCKDB),
    "failure_hotspots": (reports.failure_hotspots, hotspots.FAILURE_HOTSPOTS_DUCKDB),
}


@pytest.fixture(scope="module")
def con():
    return duck(SMALL)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_duckdb(spark, con, name):
    job, sql = ORACLES[name]
    df = job(spark, SMALL)
    expected = con.sql(W + sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(rows_of(df), duck_rows(con, W + sql))


def test_sums_agree_across_breakdowns(spark):
    holders, payments = clean_tables(spark, SMALL)
    kpi = dashboard.kpi_summary(holders, payments).first()
    total = sum(r.total_amount for r in dashboard.type_breakdown(payments).collect())
    assert abs(total - kpi.total_value) < 0.01
    assert abs(sum(r.total_amount for r in dashboard.channel_breakdown(payments).collect()) - total) < 0.01
    assert abs(sum(r.total_amount for r in dashboard.branch_performance(payments).collect()) - total) < 0.01
    statuses = dashboard.status_breakdown(payments).collect()
    assert sum(r["count"] for r in statuses) == kpi.total_transactions
    assert abs(sum(r.percentage for r in statuses) - 100) < 0.05
    assert sum(r.total_customers for r in dashboard.city_distribution(holders).collect()) == kpi.total_customers
    segs = segments.segment_summary(segments.customer_segments(holders, payments)).collect()
    assert sum(r.customer_count for r in segs) == kpi.total_customers
    assert [r.segment for r in segs] == [s for s in ("High Value", "Regular", "Low Activity", "Inactive")
                                         if s in {r.segment for r in segs}]


def test_empty_scope_reports(spark):
    holders, payments = clean_tables(spark, SMALL)
    none = payments.filter(F.lit(False))
    kpi = dashboard.kpi_summary(holders, none).first()
    assert (kpi.total_transactions, kpi.total_value, kpi.avg_value, kpi.success_rate, kpi.failed_rate) == (
        0, 0.0, 0.0, 0.0, 0.0)
    assert kpi.total_customers > 0
    for df in (dashboard.monthly_trend(none), dashboard.type_breakdown(none), dashboard.top_customers(holders, none)):
        assert df.count() == 0
    assert sql_reports.run_report(spark, "total_success_value", holders, none).first()[0] is None
    no_holders = holders.filter(F.lit(False))
    rate = sql_reports.run_report(spark, "active_inactive_customers", no_holders, none).first()
    assert (rate.active_customers, rate.inactive_customers, rate.active_rate_pct) == (0, 0, None)
    kpis, breakdowns, seg, cities = reports._global_inputs(holders, none)
    got = insights.insight_facts(kpis, breakdowns, seg, cities, key="scope").collect()
    assert [(r.rank, r.insight, r.severity) for r in got] == [(1, "no_transactions", "info")]


def test_schemas_do_not_depend_on_rows(spark):
    holders, payments = clean_tables(spark, SMALL)
    none = payments.filter(F.lit(False))
    assert dashboard.channel_breakdown(none).schema == dashboard.channel_breakdown(payments).schema
    assert dashboard.top_customers(holders, none).columns == [
        "customer_id", "city", "occupation", "account_type", "total_transactions", "total_spend", "last_transaction"]
    assert [(f.name, f.dataType) for f in payments.schema] == [(f.name, f.dataType) for f in schemas.CLEAN_PAYMENTS]
    assert [(f.name, f.dataType) for f in holders.schema] == [(f.name, f.dataType) for f in schemas.CLEAN_HOLDERS]


def test_one_pass_breakdowns_equal_the_single_reports(spark):
    _, payments = clean_tables(spark, SMALL)
    groups = dashboard.grouped_all(payments)
    for dimension, shape in dashboard.SHAPES.items():
        assert rows_of(shape(groups[dimension])) == rows_of(shape(dashboard.grouped(payments, dimension)))
    assert rows_of(dashboard.shape_status_breakdown(groups["transaction_status"])) == rows_of(
        dashboard.status_breakdown(payments))


def test_jobs_run_on_an_empty_landing_folder(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="ledgerlens-empty-")
    for name, schema in (("account_holders", schemas.RAW_HOLDERS), ("payments", schemas.RAW_PAYMENTS),
                         ("account_closures", schemas.CLOSURES), ("saved_views", schemas.SAVED_VIEWS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    kpi = reports.kpi_summary(spark, folder).first()
    assert (kpi.total_customers, kpi.total_transactions, kpi.total_value, kpi.active_share_pct) == (0, 0, 0.0, 0.0)
    assert reports.total_success_value(spark, folder).first()[0] is None
    assert reports.transaction_count(spark, folder).first()[0] == 0
    facts = reports.insight_facts(spark, folder).collect()
    assert [(r.rank, r.insight) for r in facts] == [(1, "no_transactions")]
    for job in (reports.monthly_trend, reports.type_breakdown, reports.customer_segments, reports.segment_summary,
                reports.retention_cohorts, reports.top_customers, reports.monthly_active_customers):
        assert job(spark, folder).count() == 0
    assert saved_views.view_kpis(spark, folder).count() == 0
    assert reports.date_extent(spark, folder).first() == (None, None)


def test_success_reports_of_a_few_payments(spark):
    """Type, branch and channel figures of made-up payments, worked out by hand."""
    rows = [("UPI", "100.00", "Success", "Mobile", "A"), ("UPI", "50.01", "Success", "Mobile", "B"), ("UPI", "9.00", "Failed", "Internet", "A"),
            ("ATM", "500.00", "Success", "Atm", "A")]
    payments = spark.createDataFrame([("T", "C", None, t, decimal.Decimal(a), s, c, b) for t, a, s, c, b in rows], schemas.CLEAN_PAYMENTS)
    holders = spark.createDataFrame([], schemas.CLEAN_HOLDERS)
    got = {name: [tuple(r) for r in sql_reports.run_report(spark, name, holders, payments).collect()]
           for name in ("type_success_report", "branch_success_report", "channel_distribution")}
    assert got["type_success_report"] == [("ATM", 1, 500.0, 500.0, 25.0), ("UPI", 2, 150.01, 75.01, 50.0)]
    assert got["branch_success_report"] == [("A", 2, 600.0, 300.0), ("B", 1, 50.01, 50.01)]
    assert got["channel_distribution"] == [("Mobile", 2, 150.01, 50.0), ("Atm", 1, 500.0, 25.0), ("Internet", 1, 9.0, 25.0)]


def test_monthly_change_reads_the_payments_once_and_skips_gaps(spark, capsys):
    # Made up for the test: no payment in March.
    payments = spark.range(1, 5).selectExpr(
        "CAST(make_date(2025, IF(id < 3, id, id + 1), 5) AS TIMESTAMP_NTZ) AS transaction_date",
        "'Success' AS transaction_status", "CAST(id * 100 AS DECIMAL(18,2)) AS amount")
    report = trends.month_over_month_value(payments)
    assert [tuple(r) for r in report.collect()] == [
        ("2025-01", 100.0, None, None), ("2025-02", 200.0, 100.0, 100.0), ("2025-04", 300.0, None, None), ("2025-05", 400.0, 300.0, 33.33)]
    report.explain("simple")
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Range (") == 1
