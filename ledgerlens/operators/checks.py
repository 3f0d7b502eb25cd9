"""Integrity checks of the stored clean tables and the closure cascade.

Spark enforces no primary or foreign keys, so the declared constraints of the
clean tables (unique keys, every payment has a holder, no nulls) are checked
here as aggregations; orphans are found with an anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from .joins import join_holders

PASSED = "PASSED"
FAILED = "FAILED"


def integrity_verdict(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: counts, distinct keys, orphan payments and PASSED/FAILED.

    The three figures are independent aggregations combined as scalar subqueries.
    """
    h = holders.agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )
    p_count = payments.select(F.count(F.lit(1))).scalar()
    p_distinct = payments.select(F.count_distinct("transaction_id")).scalar()
    orphans = payments.join(holders.select("customer_id"), "customer_id", "left_anti").select(F.count(F.lit(1))).scalar()
    verdict = h.select(
        "customer_count",
        "distinct_customers",
        p_count.alias("transaction_count"),
        p_distinct.alias("distinct_transactions"),
        orphans.alias("orphan_transactions"),
    )
    ok = (
        (F.col("orphan_transactions") == 0)
        & (F.col("customer_count") == F.col("distinct_customers"))
        & (F.col("transaction_count") == F.col("distinct_transactions"))
    )
    return verdict.withColumn("status", F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)))


def require_passed(verdict: DataFrame) -> DataFrame:
    """Raise when the (one-row) ``verdict`` is FAILED; return it otherwise."""
    row = verdict.first()
    if row is None or row["status"] != PASSED:
        raise RuntimeError(f"post-load integrity check failed: {row}")
    return verdict


def _null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
    )


def null_violations(holders: DataFrame, payments: DataFrame) -> DataFrame:
    """Null count of every column of both clean tables (one row per column, zeros included)."""
    return _null_counts(holders, "customers", schemas.HOLDER_COLUMNS).unionByName(
        _null_counts(payments, "transactions", schemas.PAYMENT_COLUMNS)
    )


def closed_ids(closures: DataFrame) -> DataFrame:
    """Distinct holder ids with a closure request (repeats and request times ignored)."""
    return closures.select("customer_id").distinct()


def cascade_close(holders: DataFrame, payments: DataFrame, closures: DataFrame):
    """Remove closed holders and, by cascade, all their payments.

    Returns (holders_after, payments_after, removed) where removed has one row per
    closed id that was a holder: payments_removed and value_removed (0 when none).
    """
    closed = closed_ids(closures)
    holders_after = holders.join(closed, "customer_id", "left_anti")
    payments_after = payments.join(closed, "customer_id", "left_anti")
    closed_holders = holders.select("customer_id").join(closed, "customer_id", "left_semi")
    removed_payments = (
        join_holders(payments, closed_holders, "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments_removed"), F.sum("amount").alias("value_removed"))
    )
    removed = closed_holders.join(removed_payments, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("payments_removed"), F.lit(0)).cast("bigint").alias("payments_removed"),
        F.coalesce(F.col("value_removed"), F.lit(0)).cast(schemas.MONEY).alias("value_removed"),
    )
    return holders_after, payments_after, removed
