"""Rule-based customer segments and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact_mean, money_half_even, pct
from ..functions.segments import DEFAULT_RULE, SegmentRule, segment_of, segment_position
from .dashboard import success_by_customer


def customer_segments(holders: DataFrame, payments: DataFrame, rule: SegmentRule = DEFAULT_RULE) -> DataFrame:
    """Every holder with successful spend, frequency, last success and segment.

    Payments are reduced to one row per customer before the (left) join, so the
    join is holders x paying customers, never holders x payments.
    """
    spend = success_by_customer(payments)
    joined = holders.select("customer_id", "city", "occupation", "account_type").join(spend, "customer_id", "left")
    total_spend = F.coalesce(F.round(F.col("spend"), 2), F.lit(0).cast("decimal(28,2)"))
    frequency = F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id", "city", "occupation", "account_type",
        total_spend.cast("double").alias("total_spend"),
        frequency.alias("frequency"),
        F.col("last_success").alias("last_active"),
        segment_of(total_spend, frequency, rule).alias("segment"),
    )


def summarise_segments(segments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Size, spend and frequency per segment (per scope ``keys``), business order.

    Expects columns segment, customer_count, spend_sum (exact), frequency_sum.
    """
    scope = Window.partitionBy(*keys)
    return (
        segments.select(
            *keys,
            "segment",
            F.col("customer_count").cast("bigint").alias("customer_count"),
            money_half_even(F.col("spend_sum")).alias("total_segment_spend"),
            money_half_even(exact_mean(F.col("spend_sum"), F.col("customer_count"))).alias("avg_spend"),
            F.bround(exact_mean(F.col("frequency_sum").cast("decimal(20,0)"), F.col("customer_count")), 1)
            .cast("double").alias("avg_frequency"),
            F.bround(pct(F.col("customer_count"), F.sum("customer_count").over(scope)), 2).alias("pct_of_customers"),
        )
        .orderBy(*keys, segment_position(F.col("segment")))
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Summary of the output of :func:`customer_segments`; absent segments have no row."""
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum(F.col("total_spend").cast("decimal(18,2)")).alias("spend_sum"),
        F.sum("frequency").alias("frequency_sum"),
    )
    return summarise_segments(grouped)


def segment_transitions(holders: DataFrame, payments: DataFrame,
                        period_a: tuple[str, str] = ("2025-01-01 00:00:00", "2025-12-31 23:59:59"),
                        period_b: tuple[str, str] = ("2026-01-01 00:00:00", "2026-09-30 23:59:59"),
                        rule: SegmentRule = DEFAULT_RULE) -> DataFrame:
    """How holders moved between the segments of two periods (bounds inclusive).

    Both periods are aggregated in one pass with conditional sums.
    """
    ts = F.col("transaction_date")

    def in_period(p):
        return ts.between(F.lit(p[0]).cast("timestamp_ntz"), F.lit(p[1]).cast("timestamp_ntz"))

    ok = F.col("transaction_status") == "Success"
    per_customer = (
        payments.filter(ok & (in_period(period_a) | in_period(period_b)))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(in_period(period_a), F.col("amount"))).alias("spend_a"),
            F.count_if(in_period(period_a)).alias("freq_a"),
            F.sum(F.when(in_period(period_b), F.col("amount"))).alias("spend_b"),
            F.count_if(in_period(period_b)).alias("freq_b"),
        )
    )
    joined = holders.select("customer_id").join(per_customer, "customer_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    seg_a = segment_of(F.coalesce(F.round("spend_a", 2), zero), F.coalesce("freq_a", F.lit(0)), rule)
    seg_b = segment_of(F.coalesce(F.round("spend_b", 2), zero), F.coalesce("freq_b", F.lit(0)), rule)
    return (
        joined.groupBy(seg_a.alias("segment_a"), seg_b.alias("segment_b"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(segment_position(F.col("segment_a")), segment_position(F.col("segment_b")))
    )


def dormant_holders(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Holders without any successful payment, with their attempts and last attempt."""
    attempts = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("transaction_date").alias("last_attempt"),
        F.count_if(F.col("transaction_status") == "Success").alias("successes"),
    )
    return (
        holders.select("customer_id", "city", "account_type", "customer_since")
        .join(attempts, "customer_id", "left")
        .filter(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select(
            "customer_id", "city", "account_type", "customer_since",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_attempt",
        )
    )


# DuckDB oracles over tables `customers` and `transactions`.
CUSTOMER_SEGMENTS_DUCKDB = """
, spend AS (
    SELECT customer_id, SUM(amount) AS spend, COUNT(*) AS frequency, MAX(transaction_date) AS last_active
    FROM transactions WHERE transaction_status = 'Success' GROUP BY customer_id
), metrics AS (
    SELECT c.customer_id, c.city, c.occupation, c.account_type,
           COALESCE(s.spend, 0) AS spend, COALESCE(s.frequency, 0)::BIGINT AS frequency, s.last_active
    FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
)
SELECT customer_id, city, occupation, account_type, spend::DOUBLE AS total_spend, frequency, last_active,
       CASE WHEN frequency = 0 OR spend = 0 THEN 'Inactive'
            WHEN spend >= 40000 AND frequency >= 5 THEN 'High Value'
            WHEN spend >= 5000 OR frequency >= 3 THEN 'Regular'
            ELSE 'Low Activity' END AS segment
FROM metrics
"""

SEGMENT_SUMMARY_DUCKDB = """
, spend AS (
    SELECT customer_id, SUM(amount) AS spend, COUNT(*) AS frequency
    FROM transactions WHERE transaction_status = 'Success' GROUP BY customer_id
), segmented AS (
    SELECT COALESCE(s.spend, 0) AS spend, COALESCE(s.frequency, 0) AS frequency,
           CASE WHEN COALESCE(s.frequency, 0) = 0 OR COALESCE(s.spend, 0) = 0 THEN 'Inactive'
                WHEN s.spend >= 40000 AND s.frequency >= 5 THEN 'High Value'
                WHEN s.spend >= 5000 OR s.frequency >= 3 THEN 'Regular'
                ELSE 'Low Activity' END AS segment
    FROM customers c LEFT JOIN spend s ON s.customer_id = c.customer_id
)
SELECT segment, COUNT(*)::BIGINT AS customer_count,
       SUM(spend)::DOUBLE AS total_segment_spend,
       round_even((SUM(spend) / COUNT(*))::DOUBLE, 2) AS avg_spend,
       round_even(AVG(frequency), 1) AS avg_frequency,
       round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM customers), 2) AS pct_of_customers
FROM segmented GROUP BY segment
ORDER BY CASE segment WHEN 'High Value' THEN 1 WHEN 'Regular' THEN 2 WHEN 'Low Activity' THEN 3 ELSE 4 END
"""

DORMANT_HOLDERS_DUCKDB = """
SELECT c.customer_id, c.city, c.account_type, c.customer_since,
       COUNT(t.transaction_id)::BIGINT AS attempts, MAX(t.transaction_date) AS last_attempt
FROM customers c LEFT JOIN transactions t ON t.customer_id = c.customer_id
GROUP BY c.customer_id, c.city, c.account_type, c.customer_since
HAVING COUNT(t.transaction_id) FILTER (WHERE t.transaction_status = 'Success') = 0
"""
