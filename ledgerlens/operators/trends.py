"""Time and distribution analyses over the clean tables.

Distinct-customer counts are computed by first reducing to distinct (customer,
period) pairs with a map-side combined aggregation, so a customer with a third of
all payments contributes a handful of rows per task instead of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_text
from ..functions.money import money_half_even, money_half_up, pct
from .dashboard import is_failed, is_success, success_amount
from .ordering import with_following, with_global_position


def retention_cohorts(payments: DataFrame) -> DataFrame:
    """Cohort = month of a holder's first successful payment; active holders per later month.

    Payments are first reduced to distinct (customer, month) pairs (map-side
    combined, so a hot customer costs one row per month and task); the cohort is a
    window minimum over a customer's months, which holds one row per month at most.
    """
    months = (
        payments.filter(is_success())
        .groupBy("customer_id", F.trunc(F.col("transaction_date").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = months.select(
        "month", F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    ).select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
    counts = pairs.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (
        counts.select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
            "months_since",
            size.cast("bigint").alias("cohort_size"),
            F.col("active_customers").cast("bigint"),
            money_half_up(pct(F.col("active_customers"), size)).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def monthly_active_customers(payments: DataFrame) -> DataFrame:
    """Per month: distinct holders with a successful payment and with any payment."""
    per_pair = payments.groupBy(month_text("transaction_date").alias("month"), "customer_id").agg(
        F.max(is_success().cast("int")).alias("paid")
    )
    return (
        per_pair.groupBy("month")
        .agg(
            F.sum("paid").cast("bigint").alias("active_customers"),
            F.count(F.lit(1)).alias("transacting_customers"),
        )
        .orderBy("month")
    )


def approx_monthly_active_customers(payments: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct successful payers per month (mergeable, fixed memory)."""
    return (
        payments.filter(is_success())
        .groupBy(month_text("transaction_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("active_customers_estimate"))
        .orderBy("month")
    )


def amount_quantiles_by_type(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of successful amounts per type (values taken from the data).

    percentile_approx keeps a fixed-size summary per group, so a huge type costs the
    same memory as a small one; rank error is at most n / accuracy.
    """
    return (
        payments.filter(is_success())
        .groupBy("transaction_type")
        .agg(
            F.count(F.lit(1)).alias("success_count"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "transaction_type",
            "success_count",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def month_over_month_value(payments: DataFrame) -> DataFrame:
    """Successful value per month and its change against the preceding calendar month."""
    monthly = payments.groupBy(F.trunc(F.col("transaction_date").cast("date"), "month").alias("m")).agg(
        F.coalesce(F.sum(success_amount()), F.lit(0)).alias("value")
    )
    # A row per month is left, so one window sees them all, and the payments are read only once.
    in_time = Window.orderBy("m")
    previous = F.when(F.lag("m").over(in_time) == F.add_months("m", -1), F.lag("value").over(in_time))
    total = money_half_even(F.col("value"))
    prev = money_half_even(F.col("previous"))
    return (
        monthly.withColumn("previous", previous)
        .select(
            F.date_format("m", "yyyy-MM").alias("month"),
            total.alias("total_value"),
            prev.alias("previous_value"),
            F.when(prev != 0, F.bround((total - prev) * 100 / prev, 2)).alias("change_pct"),
        )
        .orderBy("month")
    )


def customer_monthly_spend(payments: DataFrame) -> DataFrame:
    """Per holder and month: payments, successful payments, exact successful value."""
    return payments.groupBy("customer_id", month_text("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(is_success()).alias("success_count"),
        F.coalesce(F.sum(success_amount()), F.lit(0)).cast("decimal(18,2)").alias("success_value"),
    )


def spend_concentration(segments: DataFrame) -> DataFrame:
    """Share of successful spend held by each tenth of paying holders, largest first."""
    paying = segments.filter(F.col("frequency") >= 1).select(
        "customer_id", F.col("total_spend").cast("decimal(18,2)").alias("spend")
    )
    n = paying.select(F.count(F.lit(1))).scalar()
    ranked = with_global_position(paying, [F.desc("spend"), F.asc("customer_id")])
    deciles = ranked.groupBy(F.ceil(F.col("position") * 10 / n).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend")
    )
    running = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    return deciles.select(
        "decile",
        F.col("customers").cast("bigint"),
        money_half_even(F.col("spend")).alias("spend"),
        F.bround(pct(F.col("spend"), F.sum("spend").over(everything)), 2).alias("share_pct"),
        F.bround(pct(F.sum("spend").over(running), F.sum("spend").over(everything)), 2).alias("cumulative_share_pct"),
    ).orderBy("decile")


def city_branch_value(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Successful count, value and distinct payers per (holder city, booking branch)."""
    per_customer = (
        payments.filter(is_success())
        .groupBy("customer_id", "branch")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    return (
        per_customer.join(holders.select("customer_id", "city"), "customer_id")
        .groupBy("city", "branch")
        .agg(
            F.sum("n").cast("bigint").alias("success_count"),
            F.sum("v").alias("value"),
            F.count(F.lit(1)).alias("customers"),
        )
        .select("city", "branch", "success_count", money_half_even(F.col("value")).alias("success_value"),
                F.col("customers").cast("bigint"))
    )


def activity_distribution(activity: DataFrame) -> DataFrame:
    """Holders per payment count (from customer_activity), with share of all holders."""
    counts = activity.groupBy("transaction_count").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select(
        "transaction_count",
        F.col("customers").cast("bigint"),
        money_half_up(pct(F.col("customers"), F.sum("customers").over(Window.partitionBy()))).alias("share_pct"),
    ).orderBy("transaction_count")


def late_arrival_report(payments_with_arrival: DataFrame, late_after_hours: int = 24, by: tuple[str, ...] = ()) -> DataFrame:
    """Per event day (and ``by``): payments, those received more than ``late_after_hours`` late, worst delay."""
    delay = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), F.col("received_at"))
    return (
        payments_with_arrival.select(F.to_date("transaction_date").alias("day"), *by, delay.alias("delay_us"))
        .groupBy("day", *by)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("delay_us") > late_after_hours * 3600 * 1_000_000).alias("late_payments"),
            F.max("delay_us").alias("max_delay_us"),
        )
        .select("day", *by, "payments", "late_payments",
                F.round(F.col("max_delay_us") / F.lit(3_600_000_000.0), 2).alias("max_delay_hours"))
        .orderBy("day", *by)
    )


def daily_channel_counts(payments: DataFrame) -> DataFrame:
    return payments.groupBy(F.to_date("transaction_date").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_failed()).alias("failed_count"),
    )


def failure_follow_up(payments: DataFrame) -> DataFrame:
    """What holders do after a failed payment, per channel of the failed one.

    The next payment is the holder's following one in order of time and id. One holder may own a
    large share of all payments; see :func:`~ledgerlens.operators.ordering.with_following`.
    """
    columns = ["customer_id", "transaction_date", "transaction_id", "transaction_status", "channel", "amount"]
    failed = with_following(payments.select(*columns), "customer_id", ["transaction_date", "transaction_id"], "following").filter(
        F.col("transaction_status") == "Failed")
    after = F.col("following")
    status = after.transaction_status
    hours = F.timestamp_diff("MICROSECOND", F.col("transaction_date"), after.transaction_date) / F.lit(3_600_000_000.0)
    return failed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("failed_payments"),
        F.sum("amount").cast(schemas.MONEY).alias("failed_value"),
        F.count_if(status == "Success").alias("next_success"),
        F.count_if(status == "Failed").alias("next_failed"),
        F.count_if(after.isNotNull() & ~after.channel.eqNullSafe(F.col("channel"))).alias("switched_channel"),
        F.count_if(after.isNull()).alias("no_next"),
        F.avg(hours).alias("avg_hours_to_next"),
    )


def failure_alerts(counts: DataFrame, threshold_pct: float = 8.0) -> DataFrame:
    """Groups whose unrounded failure rate is strictly above ``threshold_pct``."""
    return counts.filter(F.col("failed_count") * 100 > F.col("total_transactions") * threshold_pct).select(
        "day", "channel",
        F.col("total_transactions").cast("bigint"),
        F.col("failed_count").cast("bigint"),
        money_half_even(pct(F.col("failed_count"), F.col("total_transactions"))).alias("failure_rate_pct"),
    )


def daily_channel_failure_alerts(payments: DataFrame, threshold_pct: float = 8.0) -> DataFrame:
    return failure_alerts(daily_channel_counts(payments), threshold_pct).orderBy("day", "channel")


SUMMARY_DIMENSIONS = ("transaction_type", "channel", "transaction_status", "branch")


def summary_cube(payments: DataFrame) -> DataFrame:
    """Daily and monthly summaries overall and per type, channel, status and branch.

    One pass builds the daily grain with GROUPING SETS; the monthly grain is rolled
    up from the (small) daily result rather than from the payments.
    """
    day = F.to_date("transaction_date").alias("period_start")
    sets = [["period_start"]] + [["period_start", d] for d in SUMMARY_DIMENSIONS]
    daily = (
        payments.select(day, *SUMMARY_DIMENSIONS, "amount")
        .groupingSets(sets, "period_start", *SUMMARY_DIMENSIONS)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(is_success()).alias("success_count"),
            F.sum(success_amount()).alias("success_sum"),
            F.count_if(is_failed()).alias("failed_count"),
            F.grouping_id().alias("gid"),
        )
    )
    # grouping_id has one bit per grouping column, first column highest, set when
    # the column is aggregated away: 15 = only the day, 15 - 2^(3-i) = day + dimension i.
    dimension = F.when(F.col("gid") == 15, F.lit("all"))
    value = F.when(F.col("gid") == 15, F.lit("all"))
    for i, d in enumerate(SUMMARY_DIMENSIONS):
        bit = 1 << (len(SUMMARY_DIMENSIONS) - 1 - i)
        is_d = F.col("gid") == (15 - bit)
        dimension = dimension.when(is_d, F.lit(d))
        value = value.when(is_d, F.col(d))
    daily = daily.select(
        F.lit("day").alias("grain"), "period_start", dimension.alias("dimension"), value.alias("value"),
        "txn_count", "success_count", "success_sum", "failed_count",
    )
    monthly = daily.groupBy(
        F.lit("month").alias("grain"), F.trunc("period_start", "month").alias("period_start"), "dimension", "value"
    ).agg(
        F.sum("txn_count").alias("txn_count"), F.sum("success_count").alias("success_count"),
        F.sum("success_sum").alias("success_sum"), F.sum("failed_count").alias("failed_count"),
    )
    return daily.unionByName(monthly).select(
        "grain", "period_start", "dimension", "value",
        F.col("txn_count").cast("bigint"), F.col("success_count").cast("bigint"),
        F.coalesce(money_half_even(F.col("success_sum")), F.lit(0.0)).alias("success_value"),
        F.col("failed_count").cast("bigint"),
    )


# DuckDB oracles over tables `customers` and `transactions`.
MONTHLY_ACTIVE_CUSTOMERS_DUCKDB = """
SELECT strftime(transaction_date, '%Y-%m') AS month,
       COUNT(DISTINCT customer_id) FILTER (WHERE transaction_status = 'Success')::BIGINT AS active_customers,
       COUNT(DISTINCT customer_id)::BIGINT AS transacting_customers
FROM transactions GROUP BY 1 ORDER BY 1
"""

CUSTOMER_MONTHLY_SPEND_DUCKDB = """
SELECT customer_id, strftime(transaction_date, '%Y-%m') AS month, COUNT(*)::BIGINT AS txn_count,
       COUNT(*) FILTER (WHERE transaction_status = 'Success')::BIGINT AS success_count,
       COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DECIMAL(18,2) AS success_value
FROM transactions GROUP BY 1, 2
"""

RETENTION_COHORTS_DUCKDB = """
, months AS (
    SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
    FROM transactions WHERE transaction_status = 'Success'
), firsts AS (SELECT customer_id, MIN(month) AS cohort FROM months GROUP BY customer_id)
SELECT strftime(f.cohort, '%Y-%m') AS cohort_month, date_diff('month', f.cohort, m.month)::INTEGER AS months_since,
       (SELECT COUNT(*) FROM firsts f2 WHERE f2.cohort = f.cohort)::BIGINT AS cohort_size,
       COUNT(*)::BIGINT AS active_customers,
       ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM firsts f2 WHERE f2.cohort = f.cohort), 2) AS retention_pct
FROM months m JOIN firsts f USING (customer_id)
GROUP BY f.cohort, m.month ORDER BY 1, 2
"""

DAILY_CHANNEL_FAILURE_ALERTS_DUCKDB = """
SELECT CAST(transaction_date AS DATE) AS day, channel, COUNT(*)::BIGINT AS total_transactions,
       COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS failed_count,
       round_even(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Failed') / COUNT(*), 2) AS failure_rate_pct
FROM transactions GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE transaction_status = 'Failed') * 100 > COUNT(*) * 8
ORDER BY 1, 2
"""

CITY_BRANCH_VALUE_DUCKDB = """
SELECT c.city, t.branch, COUNT(*)::BIGINT AS success_count, SUM(t.amount)::DOUBLE AS success_value,
       COUNT(DISTINCT t.customer_id)::BIGINT AS customers
FROM transactions t JOIN customers c ON c.customer_id = t.customer_id
WHERE t.transaction_status = 'Success' GROUP BY 1, 2
"""

ACTIVITY_DISTRIBUTION_DUCKDB = """
, counts AS (
    SELECT c.customer_id, COUNT(t.transaction_id)::BIGINT AS transaction_count
    FROM customers c LEFT JOIN transactions t ON t.customer_id = c.customer_id GROUP BY c.customer_id
)
SELECT transaction_count, COUNT(*)::BIGINT AS customers,
       ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM customers), 2) AS share_pct
FROM counts GROUP BY 1 ORDER BY 1
"""

MONTH_OVER_MONTH_VALUE_DUCKDB = """
, monthly AS (
    SELECT date_trunc('month', transaction_date)::DATE AS m,
           COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DOUBLE AS total_value
    FROM transactions GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS month, a.total_value, b.total_value AS previous_value,
       CASE WHEN b.total_value <> 0 THEN round_even((a.total_value - b.total_value) * 100 / b.total_value, 2) END
           AS change_pct
FROM monthly a LEFT JOIN monthly b ON b.m = a.m - INTERVAL 1 MONTH ORDER BY 1
"""

LATE_ARRIVAL_REPORT_DUCKDB = """
SELECT CAST(transaction_date AS DATE) AS day, COUNT(*)::BIGINT AS payments,
       COUNT(*) FILTER (WHERE received_at > transaction_date + INTERVAL 24 HOUR)::BIGINT AS late_payments,
       ROUND(MAX(epoch_us(received_at) - epoch_us(transaction_date)) / 3600000000.0, 2) AS max_delay_hours
FROM staged_payments WHERE reason IS NULL GROUP BY 1 ORDER BY 1
"""

LATE_ARRIVAL_REPORT_BY_CHANNEL_DUCKDB = """
SELECT CAST(transaction_date AS DATE) AS day, channel, COUNT(*)::BIGINT AS payments,
       COUNT(*) FILTER (WHERE received_at > transaction_date + INTERVAL 24 HOUR)::BIGINT AS late_payments,
       ROUND(MAX(epoch_us(received_at) - epoch_us(transaction_date)) / 3600000000.0, 2) AS max_delay_hours
FROM staged_payments WHERE reason IS NULL GROUP BY 1, 2
"""

SUMMARY_CUBE_DUCKDB = """
, daily AS (
    SELECT CAST(transaction_date AS DATE) AS period_start,
           CASE WHEN GROUPING(transaction_type) = 0 THEN 'transaction_type'
                WHEN GROUPING(channel) = 0 THEN 'channel'
                WHEN GROUPING(transaction_status) = 0 THEN 'transaction_status'
                WHEN GROUPING(branch) = 0 THEN 'branch' ELSE 'all' END AS dimension,
           CASE WHEN GROUPING(transaction_type) = 0 THEN transaction_type
                WHEN GROUPING(channel) = 0 THEN channel
                WHEN GROUPING(transaction_status) = 0 THEN transaction_status
                WHEN GROUPING(branch) = 0 THEN branch ELSE 'all' END AS value,
           COUNT(*) AS txn_count, COUNT(*) FILTER (WHERE transaction_status = 'Success') AS success_count,
           SUM(amount) FILTER (WHERE transaction_status = 'Success') AS success_sum,
           COUNT(*) FILTER (WHERE transaction_status = 'Failed') AS failed_count
    FROM transactions
    GROUP BY GROUPING SETS ((1), (1, transaction_type), (1, channel), (1, transaction_status), (1, branch))
)
SELECT 'day' AS grain, period_start, dimension, value, txn_count::BIGINT AS txn_count,
       success_count::BIGINT AS success_count, COALESCE(success_sum, 0)::DOUBLE AS success_value,
       failed_count::BIGINT AS failed_count FROM daily
UNION ALL
SELECT 'month', date_trunc('month', period_start)::DATE, dimension, value, SUM(txn_count)::BIGINT,
       SUM(success_count)::BIGINT, COALESCE(SUM(success_sum), 0)::DOUBLE, SUM(failed_count)::BIGINT
FROM daily GROUP BY 1, 2, 3, 4
"""

PARTITIONED_PAYMENT_STORE_DUCKDB = """
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       COUNT(*)::BIGINT AS row_count, SUM(amount)::DECIMAL(18,2) AS value_total,
       MIN(transaction_date) AS first_ts, MAX(transaction_date) AS last_ts
FROM transactions GROUP BY 1, 2 ORDER BY 1, 2
"""

FAILURE_FOLLOW_UP_DUCKDB = """
SELECT channel, COUNT(*)::BIGINT AS failed_payments, SUM(amount)::DECIMAL(18,2) AS failed_value,
       COUNT(*) FILTER (WHERE next_status = 'Success')::BIGINT AS next_success,
       COUNT(*) FILTER (WHERE next_status = 'Failed')::BIGINT AS next_failed,
       COUNT(*) FILTER (WHERE next_id IS NOT NULL AND next_channel IS DISTINCT FROM channel)::BIGINT AS switched_channel,
       COUNT(*) FILTER (WHERE next_id IS NULL)::BIGINT AS no_next,
       AVG((epoch_us(next_date) - epoch_us(transaction_date)) / 3600000000.0) AS avg_hours_to_next
FROM (SELECT *, lead(transaction_id) OVER w AS next_id, lead(transaction_status) OVER w AS next_status,
             lead(channel) OVER w AS next_channel, lead(transaction_date) OVER w AS next_date
      FROM transactions WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id))
WHERE transaction_status = 'Failed' GROUP BY channel
"""
