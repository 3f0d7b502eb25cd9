"""The whole dashboard page for one selection, from the stored clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators import dashboard, segments
from ..operators.filters import FilterSpec
from ..sources.store import new_token
from .common import store, stored_clean_tables
from .csv_jobs import write_clean_csv
from .reports import insight_facts_of

#: The column that names the rows of each section; a section without one has a single row.
ITEMS = {
    "kpi_summary": None, "monthly_trend": "month", "type_breakdown": "transaction_type", "channel_breakdown": "channel",
    "status_breakdown": "transaction_status", "branch_performance": "branch", "city_distribution": "city",
    "top_customers": "customer_id", "segment_summary": "segment", "insight_facts": "insight",
}


def dashboard_sections(holders: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Every report of the page by name. The five breakdowns come from one pass over the payments."""
    groups = dashboard.grouped_all(payments)
    return {
        "kpi_summary": dashboard.kpi_summary(holders, payments),
        "monthly_trend": dashboard.shape_monthly_trend(groups["month"]),
        "type_breakdown": dashboard.shape_type_breakdown(groups["transaction_type"]),
        "channel_breakdown": dashboard.shape_channel_breakdown(groups["channel"]),
        "status_breakdown": dashboard.shape_status_breakdown(groups["transaction_status"]),
        "branch_performance": dashboard.shape_branch_performance(groups["branch"]),
        "city_distribution": dashboard.city_distribution(holders),
        "top_customers": dashboard.top_customers(holders, payments, top_n=10),
        "segment_summary": segments.segment_summary(segments.customer_segments(holders, payments)),
        "insight_facts": insight_facts_of(holders, payments),
    }


def dashboard_page(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """All sections in one long table: section, item (the row's name), measure and value."""
    def measures(section: str, report: DataFrame) -> DataFrame:
        numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType)]
        item = F.col(ITEMS[section]) if ITEMS[section] else F.lit("all")
        named = report.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in numbers])
        return named.unpivot("item", numbers, "measure", "value").select(F.lit(section).alias("section"), "item", "measure", "value")

    parts = [measures(section, report) for section, report in dashboard_sections(holders, payments).items()]
    return reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())


def dashboard_refresh(spark: SparkSession, selection: FilterSpec = FilterSpec()) -> DataFrame:
    """The page for one selection of the stored clean tables; its payments are written as CSV.

    The selected rows are stored once, and every section reads only the columns it needs of them.
    """
    st = store(spark)
    holders, payments = selection.apply(*stored_clean_tables(spark))
    holders = st.read_path(st.write("intermediate/selected_customers", holders), schemas.CLEAN_HOLDERS)
    payments = st.read_path(st.write("intermediate/selected_transactions", payments), schemas.CLEAN_PAYMENTS)
    write_clean_csv(payments, f"{st.root}/exports/selection-{new_token()}")
    return st.read_path(st.replace("dashboard_page", dashboard_page(holders, payments)))
