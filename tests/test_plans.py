"""Physical plan shape: native expressions only, semi/anti joins, top-k, pushdown."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import SMALL
from ledgerlens.operators import dashboard
from ledgerlens.plans import reports, saved_views, storage_jobs
from ledgerlens.plans.common import clean_tables, store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [
    reports.kpi_summary, reports.top_spenders_sql, reports.monthly_trend, reports.customer_segments,
    reports.business_insights, saved_views.view_kpis, saved_views.view_breakdowns, reports.spend_concentration,
    reports.inr_amount_text, reports.top_customers_by_city,
])
def test_no_python_in_report_plans(spark, job):
    plan = optimized_of(job(spark, SMALL))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_holder_check_is_a_semi_join_and_orphans_an_anti_join(spark):
    holders, payments = clean_tables(spark, SMALL)
    assert "LeftSemi" in optimized_of(payments)
    orphans = payments.join(holders.select("customer_id"), "customer_id", "left_anti")
    assert "LeftAnti" in optimized_of(orphans)


def test_top_spenders_use_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan_of(reports.top_spenders_sql(spark, SMALL))
    assert "TakeOrderedAndProject" in plan_of(reports.top_customers(spark, SMALL))


def test_top_per_city_limits_before_the_shuffle(spark):
    holders, payments = clean_tables(spark, SMALL)
    df = dashboard.top_customers_by_city(holders, payments)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_view_scope_uses_equi_joins_only(spark):
    df = saved_views.view_payments(spark, SMALL)
    plan = optimized_of(df)
    assert "Cross" not in plan and "BroadcastNestedLoopJoin" not in plan_of(df)


def test_stored_tables_get_pushed_filters_and_pruned_columns(spark, fresh_store):
    storage_jobs.load_and_validate(spark, SMALL)
    stored = storage_jobs.read_clean_payments(spark)
    df = stored.filter(F.col("transaction_status") == "Success").select("customer_id", "amount")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(transaction_status), EqualTo(transaction_status,Success)]" in plan
    assert "ReadSchema: struct<customer_id:string,amount:decimal(18,2),transaction_status:string>" in plan


def test_keep_first_limits_before_the_shuffle(spark):
    holders, payments = clean_tables(spark, SMALL)
    plan = plan_of(payments)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_duplicate_report_needs_no_join(spark):
    from ledgerlens.operators import quality
    from ledgerlens.sources import SourceTables

    plan = optimized_of(quality.duplicate_payment_report(SourceTables(spark, SMALL).raw_payments()))
    assert "Join" not in plan


def test_view_reports_read_stored_cities_and_aggregates(spark):
    scope = saved_views._scope(spark, SMALL)
    assert "Join" not in optimized_of(scope.paid)
    before = set(scope.cube().collect())
    st = store(spark)
    scope.store_aggregates(lambda name, table: st.read_path(st.write(f"intermediate/{name}", table), table.schema))
    assert "Aggregate" not in optimized_of(scope.cube()) + optimized_of(scope.success_by_customer())
    assert set(scope.cube().collect()) == before
