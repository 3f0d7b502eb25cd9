"""Cash reserves and counter capacity of branches, from what their busiest days needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .dashboard import is_success

HOURS = range(24)


def _covering(daily: str, covered_pct: int) -> Column:
    """The smallest value that at least ``covered_pct`` percent of ``days`` don't exceed.

    ``daily`` lists the days with payments, largest first; the days that it lacks have the value 0.
    """
    exceeding = F.floor(F.col("days") * (100 - covered_pct) / 100).cast("int")
    return F.get(daily, exceeding)


def branch_resource_plan(payments: DataFrame, covered_pct: int = 95) -> DataFrame:
    """Per branch and weekday: cash and counter payments that cover nearly all days, and the busiest hour.

    The payments are reduced to one row per branch and day at once, so what is listed per weekday
    is bounded by the calendar. Days without payments count with 0.
    """
    day = F.to_date("transaction_date")
    at_counter = F.coalesce(F.col("channel") == "Branch", F.lit(False))
    cash = F.sum(F.when(is_success() & (F.col("transaction_type") == "ATM"), F.col("amount")).otherwise(F.lit(0).cast(schemas.MONEY)))
    daily = payments.groupBy("branch", day.alias("day")).agg(
        cash.alias("cash"), F.count_if(at_counter).alias("counter"),
        *[F.count_if(at_counter & (F.hour("transaction_date") == h)).alias(f"hour_{h}") for h in HOURS])
    weekdays = daily.groupBy("branch", (F.weekday("day") + 1).alias("weekday")).agg(
        F.min("day").alias("first"), F.max("day").alias("last"),
        F.sort_array(F.collect_list("cash"), asc=False).alias("cash"), F.sort_array(F.collect_list("counter"), asc=False).alias("counter"),
        F.array(*[F.sum(f"hour_{h}") for h in HOURS]).alias("hours"))
    # From here on there are at most seven rows per branch.
    branches = weekdays.groupBy("branch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("cash", "counter", "hours")))).alias("figures"))
    everywhere = Window.partitionBy()
    calendar = branches.withColumns({"first": F.min("first").over(everywhere), "last": F.max("last").over(everywhere)})
    plan = calendar.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    until_weekday = F.pmod(F.col("weekday") - 1 - F.weekday("first"), F.lit(7))
    days = F.floor((F.date_diff("last", "first") - until_weekday) / 7) + 1
    figures = F.try_element_at("figures", F.col("weekday"))
    found = plan.select("branch", "weekday", days.alias("days"), figures.alias("f")).filter("days > 0").select("branch", "weekday", "days", "f.*")
    busiest = F.array_max("hours")
    return found.select(
        "branch", "weekday", "days",
        F.coalesce(_covering("cash", covered_pct), F.lit(0)).cast(schemas.MONEY).alias("cash_reserve"),
        F.coalesce(_covering("counter", covered_pct), F.lit(0)).cast("bigint").alias("counter_capacity"),
        F.when(busiest > 0, F.array_position("hours", busiest) - 1).cast("int").alias("busiest_hour"),
    ).orderBy("branch", "weekday")


#: The same plan in DuckDB over an explicit calendar, to follow the clean tables' WITH clause.
BRANCH_RESOURCE_PLAN_DUCKDB = """
, calendar AS (
    SELECT unnest(generate_series(min(transaction_date)::DATE, max(transaction_date)::DATE, INTERVAL 1 DAY))::DATE AS day FROM transactions
),
branch_days AS (
    SELECT b.branch, c.day, isodow(c.day)::INTEGER AS weekday,
           coalesce(SUM(t.amount) FILTER (WHERE t.transaction_status = 'Success' AND t.transaction_type = 'ATM'), 0)::DECIMAL(18,2) AS cash,
           COUNT(*) FILTER (WHERE t.channel = 'Branch')::BIGINT AS counter
    FROM (SELECT DISTINCT branch FROM transactions) b CROSS JOIN calendar c
    LEFT JOIN transactions t ON t.branch = b.branch AND t.transaction_date::DATE = c.day
    GROUP BY ALL
),
hours AS (
    SELECT branch, isodow(transaction_date)::INTEGER AS weekday, hour(transaction_date)::INTEGER AS hour, COUNT(*) AS n
    FROM transactions WHERE channel = 'Branch' GROUP BY ALL
)
SELECT branch, weekday, COUNT(*)::BIGINT AS days, quantile_disc(cash, 0.95) AS cash_reserve, quantile_disc(counter, 0.95) AS counter_capacity,
       (SELECT arg_max(hour, (n, -hour)) FROM hours h WHERE h.branch = d.branch AND h.weekday = d.weekday) AS busiest_hour
FROM branch_days d GROUP BY branch, weekday
"""
