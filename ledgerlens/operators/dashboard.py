"""Dashboard figures over the clean tables: headline KPIs, breakdowns, top spenders.

These are the dashboard's own definitions, which differ from the SQL reports on
purpose (for example the type breakdown counts every status but sums only
successful value, and an empty month shows a mean of 0.0 instead of null).
Ratios and means are rounded to nearest with ties to even; money sums are exact
decimals. Every breakdown is one aggregation; shares divide by the total of the
already aggregated groups, so there is no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..functions.money import exact_mean, inr_text, money_half_even, pct
from .joins import materialise

SUCCESS = "Success"
FAILED = "Failed"


def is_success() -> Column:
    return F.col("transaction_status") == SUCCESS


def is_failed() -> Column:
    return F.col("transaction_status") == FAILED


def success_amount() -> Column:
    return F.when(is_success(), F.col("amount"))


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _share_of_all(count_col: str) -> Column:
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy()))


def kpi_summary(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Headline figures; never null, 0 / 0.0 on an empty scope.

    The holder count is a scalar subquery on the holders table, so both tables are
    aggregated independently and nothing is joined.
    """
    holder_count = holders.select(F.count(F.lit(1))).scalar()
    agg = payments.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_success()).alias("success_count"),
        F.count_if(is_failed()).alias("failed_count"),
        F.sum(success_amount()).alias("success_sum"),
        F.count_distinct(F.when(is_success(), F.col("customer_id"))).alias("active_customers"),
    )
    return kpi_columns(agg, holder_count)


def kpi_columns(agg: DataFrame, holder_count: Column, keys: tuple[str, ...] = ()) -> DataFrame:
    """KPI columns from per-scope counts (total_transactions, success_count,
    failed_count, success_sum, active_customers) and the scope's holder count."""
    total = F.col("total_transactions")
    return agg.select(
        *keys,
        holder_count.cast("bigint").alias("total_customers"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        total.cast("bigint").alias("total_transactions"),
        _zero_if_null(money_half_even(F.col("success_sum"))).alias("total_value"),
        _zero_if_null(money_half_even(exact_mean(F.col("success_sum"), F.col("success_count")))).alias("avg_value"),
        _zero_if_null(F.bround(pct(F.col("success_count"), total), 2)).alias("success_rate"),
        _zero_if_null(F.bround(pct(F.col("failed_count"), total), 2)).alias("failed_rate"),
        F.col("failed_count").cast("bigint").alias("failed_count"),
        F.bround(
            F.col("active_customers") * F.lit(100.0) / F.greatest(holder_count, F.lit(1)).cast("double"), 1
        ).alias("active_share_pct"),
    )


def group_aggs() -> list[Column]:
    """The figures every breakdown is shaped from: counts and the exact successful value."""
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(is_success()).alias("success_count"),
        F.sum(success_amount()).alias("success_sum"),
        F.count_if(is_failed()).alias("failed_count"),
    ]


# Breakdown dimension -> the payment expression it groups by.
BREAKDOWN_KEYS = {
    "month": lambda: month_text("transaction_date"),
    "transaction_type": lambda: F.col("transaction_type"),
    "channel": lambda: F.col("channel"),
    "transaction_status": lambda: F.col("transaction_status"),
    "branch": lambda: F.col("branch"),
}


def grouped(payments: DataFrame, dimension: str) -> DataFrame:
    """(dimension value, group figures) for one breakdown dimension."""
    return payments.groupBy(BREAKDOWN_KEYS[dimension]().alias(dimension)).agg(*group_aggs())


def grouped_all(payments: DataFrame) -> dict[str, DataFrame]:
    """The group figures of every breakdown dimension from one pass over the payments.

    One GROUPING SETS aggregation (one scan, map-side combined) produces all five
    groupings; each is then selected by its grouping id from the small result, which
    is materialised once. Used when many dashboard tables are rebuilt together.
    """
    names = list(BREAKDOWN_KEYS)
    keyed = payments.select(*[BREAKDOWN_KEYS[n]().alias(n) for n in names], "amount")
    # Aggregates read the original status even in sets where it is not a grouping key.
    cube = keyed.groupingSets([[n] for n in names], *names).agg(*group_aggs(), F.grouping_id().alias("gid"))
    cube = materialise(cube)
    out = {}
    for i, n in enumerate(names):
        only_this = (1 << len(names)) - 1 - (1 << (len(names) - 1 - i))
        out[n] = cube.filter(F.col("gid") == only_this).select(n, "txn_count", "success_count", "success_sum",
                                                                  "failed_count")
    return out


def _total_value(c: str = "success_sum") -> Column:
    return _zero_if_null(money_half_even(F.col(c)))


def shape_monthly_trend(groups: DataFrame) -> DataFrame:
    """Per month: all payments, successful value, mean successful ticket (0.0 if none)."""
    return groups.select(
        "month",
        F.col("txn_count").alias("total_transactions"),
        _total_value().alias("total_value"),
        _zero_if_null(money_half_even(exact_mean(F.col("success_sum"), F.col("success_count")))).alias("avg_value"),
    ).orderBy("month")


def shape_type_breakdown(groups: DataFrame) -> DataFrame:
    """Per type: all payments, their successful value, share of all payments."""
    return groups.select(
        "transaction_type",
        F.col("txn_count").alias("count"),
        _total_value().alias("total_amount"),
        F.bround(_share_of_all("txn_count"), 2).alias("volume_pct"),
    ).orderBy(F.desc("total_amount"), F.asc("transaction_type"))


def shape_channel_breakdown(groups: DataFrame) -> DataFrame:
    """Per channel: all payments, successful value, failed count and failure rate."""
    return groups.select(
        "channel",
        F.col("txn_count").alias("count"),
        _total_value().alias("total_amount"),
        "failed_count",
        F.bround(pct(F.col("failed_count"), F.col("txn_count")), 2).alias("failure_rate_pct"),
    ).orderBy(F.desc("count"), F.asc("channel"))


def shape_status_breakdown(groups: DataFrame) -> DataFrame:
    """Per status: payments and share of all payments."""
    return groups.select(
        "transaction_status",
        F.col("txn_count").alias("count"),
        F.bround(_share_of_all("txn_count"), 2).alias("percentage"),
    ).orderBy(F.desc("count"), F.asc("transaction_status"))


def shape_branch_performance(groups: DataFrame) -> DataFrame:
    """Per branch: payments of any status and successful value (0.0 when none)."""
    return groups.select(
        "branch",
        F.col("txn_count").alias("transaction_count"),
        _total_value().alias("total_amount"),
    ).orderBy(F.desc("total_amount"), F.asc("branch"))


SHAPES = {
    "month": shape_monthly_trend,
    "transaction_type": shape_type_breakdown,
    "channel": shape_channel_breakdown,
    "transaction_status": shape_status_breakdown,
    "branch": shape_branch_performance,
}


def monthly_trend(payments: DataFrame) -> DataFrame:
    return shape_monthly_trend(grouped(payments, "month"))


def type_breakdown(payments: DataFrame) -> DataFrame:
    return shape_type_breakdown(grouped(payments, "transaction_type"))


def channel_breakdown(payments: DataFrame) -> DataFrame:
    return shape_channel_breakdown(grouped(payments, "channel"))


def status_breakdown(payments: DataFrame) -> DataFrame:
    return shape_status_breakdown(grouped(payments, "transaction_status"))


def branch_performance(payments: DataFrame) -> DataFrame:
    return shape_branch_performance(grouped(payments, "branch"))


def account_mix_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("account_type") == "Savings").alias("savings_count"),
        F.count_if(F.col("account_type") == "Salary").alias("salary_count"),
        F.count_if(F.col("account_type") == "Current").alias("current_count"),
    ]


def city_distribution(holders: DataFrame) -> DataFrame:
    """Per city: holders and their account-type mix, share of all holders."""
    return (
        holders.groupBy("city")
        .agg(*account_mix_aggs())
        .select(
            "city", "total_customers", "savings_count", "salary_count", "current_count",
            F.bround(_share_of_all("total_customers"), 2).alias("pct_of_total"),
        )
        .orderBy(F.desc("total_customers"), F.asc("city"))
    )


def success_by_customer(payments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per customer (and optional scope keys): successful payments, exact spend, last time.

    Partial aggregation runs before the shuffle, so a customer holding a large share
    of all payments sends one row per map task, not all of its payments.
    """
    return (
        payments.filter(is_success())
        .groupBy(*keys, "customer_id")
        .agg(
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount").alias("spend"),
            F.max("transaction_date").alias("last_success"),
        )
    )


def top_customers(holders: DataFrame, payments: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` successful spenders with profile and last successful payment day."""
    spend = success_by_customer(payments)
    return (
        spend.join(holders.select("customer_id", "city", "occupation", "account_type"), "customer_id")
        .select(
            "customer_id", "city", "occupation", "account_type",
            F.col("frequency").alias("total_transactions"),
            money_half_even(F.col("spend")).alias("total_spend"),
            F.date_format("last_success", "yyyy-MM-dd").alias("last_transaction"),
        )
        .orderBy(F.desc("total_spend"), F.asc("customer_id"))
        .limit(top_n)
    )


def top_customers_by_city(holders: DataFrame, payments: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` successful spenders of every city.

    The rank filter becomes a per-partition group limit before the shuffle, so each
    map task sends at most ``top_n`` rows per city however many holders a city has.
    """
    spend = success_by_customer(payments).join(holders.select("customer_id", "city"), "customer_id")
    order = Window.partitionBy("city").orderBy(F.desc("spend"), F.asc("customer_id"))
    return (
        spend.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top_n)
        .select(
            "city",
            F.col("rank").cast("int").alias("rank"),
            "customer_id",
            money_half_even(F.col("spend")).alias("total_spend"),
            F.col("frequency").alias("total_transactions"),
        )
    )


def inr_amounts(payments: DataFrame) -> DataFrame:
    """Every payment amount in Indian currency notation."""
    return payments.select("transaction_id", inr_text(F.col("amount")).alias("amount_inr"))


FILTER_DIMENSIONS = ("transaction_type", "transaction_status", "channel", "branch")


def filter_options(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sorted distinct values of every dashboard filter (city from holders, the rest
    from payments); position follows Unicode code point order, nulls are no option."""
    cities = holders.select(F.lit("city").alias("dimension"), F.col("city").alias("value"))
    others = payments.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in FILTER_DIMENSIONS]))
        .alias("o")
    ).select("o.dimension", "o.value")
    options = cities.unionByName(others).filter(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("dimension").orderBy("value")
    return options.withColumn("position", F.row_number().over(order).cast("int")).orderBy("dimension", "position")


def date_extent(payments: DataFrame) -> DataFrame:
    """First and last calendar day with a payment (the date filter's default range)."""
    return payments.agg(
        F.to_date(F.min("transaction_date")).alias("min_date"),
        F.to_date(F.max("transaction_date")).alias("max_date"),
    )


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over tables `customers` and `transactions`
# (ties to even via round_even), used as test oracles.
# ---------------------------------------------------------------------------

KPI_SUMMARY_DUCKDB = """
SELECT (SELECT COUNT(*) FROM customers)::BIGINT AS total_customers,
       COUNT(DISTINCT customer_id) FILTER (WHERE transaction_status = 'Success')::BIGINT AS active_customers,
       COUNT(*)::BIGINT AS total_transactions,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_value,
       COALESCE(round_even((SUM(amount) FILTER (WHERE transaction_status = 'Success'))::DOUBLE
                / NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'Success'), 0), 2), 0.0) AS avg_value,
       COALESCE(round_even(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Success') / NULLIF(COUNT(*), 0), 2), 0.0)
           AS success_rate,
       COALESCE(round_even(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Failed') / NULLIF(COUNT(*), 0), 2), 0.0)
           AS failed_rate,
       COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS failed_count,
       round_even(100.0 * COUNT(DISTINCT customer_id) FILTER (WHERE transaction_status = 'Success')
                  / greatest((SELECT COUNT(*) FROM customers), 1), 1) AS active_share_pct
FROM transactions
"""

MONTHLY_TREND_DUCKDB = """
SELECT strftime(transaction_date, '%Y-%m') AS month, COUNT(*)::BIGINT AS total_transactions,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_value,
       COALESCE(round_even((SUM(amount) FILTER (WHERE transaction_status = 'Success'))::DOUBLE
                / NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'Success'), 0), 2), 0.0) AS avg_value
FROM transactions GROUP BY 1 ORDER BY 1
"""

TYPE_BREAKDOWN_DUCKDB = """
SELECT transaction_type, COUNT(*)::BIGINT AS count,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_amount,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM transactions), 2) AS volume_pct
FROM transactions GROUP BY 1 ORDER BY total_amount DESC, transaction_type
"""

CHANNEL_BREAKDOWN_DUCKDB = """
SELECT channel, COUNT(*)::BIGINT AS count,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_amount,
       COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS failed_count,
       round_even(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Failed') / COUNT(*), 2) AS failure_rate_pct
FROM transactions GROUP BY 1 ORDER BY count DESC, channel
"""

STATUS_BREAKDOWN_DUCKDB = """
SELECT transaction_status, COUNT(*)::BIGINT AS count,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM transactions), 2) AS percentage
FROM transactions GROUP BY 1 ORDER BY count DESC, transaction_status
"""

BRANCH_PERFORMANCE_DUCKDB = """
SELECT branch, COUNT(*)::BIGINT AS transaction_count,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_amount
FROM transactions GROUP BY 1 ORDER BY total_amount DESC, branch
"""

CITY_DISTRIBUTION_DUCKDB = """
SELECT city, COUNT(*)::BIGINT AS total_customers,
       COUNT(*) FILTER (WHERE account_type = 'Savings')::BIGINT AS savings_count,
       COUNT(*) FILTER (WHERE account_type = 'Salary')::BIGINT AS salary_count,
       COUNT(*) FILTER (WHERE account_type = 'Current')::BIGINT AS current_count,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM customers), 2) AS pct_of_total
FROM customers GROUP BY 1 ORDER BY total_customers DESC, city
"""

TOP_CUSTOMERS_BY_CITY_DUCKDB = """
, spend AS (
    SELECT c.city, t.customer_id, SUM(t.amount)::DOUBLE AS total_spend, COUNT(*)::BIGINT AS total_transactions
    FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
    WHERE t.transaction_status = 'Success' GROUP BY c.city, t.customer_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY total_spend DESC, customer_id)::INTEGER AS rank FROM spend
)
SELECT city, rank, customer_id, total_spend, total_transactions FROM ranked WHERE rank <= 5
"""

FILTER_OPTIONS_DUCKDB = """
, options AS (
    SELECT DISTINCT 'city' AS dimension, city AS value FROM customers WHERE city IS NOT NULL
    UNION SELECT DISTINCT 'transaction_type', transaction_type FROM transactions WHERE transaction_type IS NOT NULL
    UNION SELECT DISTINCT 'transaction_status', transaction_status FROM transactions WHERE transaction_status IS NOT NULL
    UNION SELECT DISTINCT 'channel', channel FROM transactions WHERE channel IS NOT NULL
    UNION SELECT DISTINCT 'branch', branch FROM transactions WHERE branch IS NOT NULL
)
SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY value)::INTEGER AS position
FROM options
"""

DATE_EXTENT_DUCKDB = """
SELECT CAST(MIN(transaction_date) AS DATE) AS min_date, CAST(MAX(transaction_date) AS DATE) AS max_date
FROM transactions
"""
