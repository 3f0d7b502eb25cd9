"""Combinations of attributes under which payments fail more often than their parts explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dashboard import is_failed
from .joins import join_holders

ATTRIBUTES = ("transaction_type", "channel", "branch", "city", "account_type")
OPEN = "*"


def failure_hotspots(holders: DataFrame, payments: DataFrame, min_payments: int = 100, deviations: float = 3) -> DataFrame:
    """Combinations whose failures exceed those expected from every wider combination.

    A combination fixes some ``ATTRIBUTES`` and leaves the others open ('*'). It is expected to fail
    as often as the worst of its parents, which have one attribute more open, and is listed when it
    lies more than ``deviations`` standard deviations above that. Payments are counted once per
    set of values; all combinations come from these counts.
    """
    profiled = join_holders(payments.select("customer_id", *ATTRIBUTES[:3], is_failed().alias("failed")),
                            holders.select("customer_id", *ATTRIBUTES[3:]))
    counted = profiled.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f"))
    # An open attribute is a null array, a missing value an array that holds null.
    cube = counted.select(*[F.array(a).alias(a) for a in ATTRIBUTES], "n", "f").cube(*ATTRIBUTES).agg(
        F.sum("n").alias("payments"), F.sum("f").alias("failed_payments"))
    combinations = cube.select(F.struct(*ATTRIBUTES).alias("combination"), "payments", "failed_payments",
                               (F.col("failed_payments") / F.col("payments")).alias("failure_rate"))
    opened = [F.when(F.col(f"combination.{a}").isNotNull(), F.struct(*[
        (F.when(F.lit(False), F.col(f"combination.{b}")) if a == b else F.col(f"combination.{b}")).alias(b) for b in ATTRIBUTES]))
        for a in ATTRIBUTES]
    children = combinations.filter((F.col("payments") >= min_payments) & (F.col("failed_payments") > 0))
    parents = combinations.select(F.col("combination").alias("parent"), F.col("failure_rate").alias("parent_rate"))
    expected = children.select("*", F.explode(F.array_compact(F.array(*opened))).alias("parent")).join(parents, "parent").groupBy(
        "combination", "payments", "failed_payments", "failure_rate").agg(F.max("parent_rate").alias("expected_rate"))
    n, r = F.col("payments"), F.col("expected_rate")
    return expected.filter(F.col("failed_payments") - n * r > deviations * F.sqrt(n * r * (1 - r))).select(
        *[F.when(F.col(f"combination.{a}").isNull(), OPEN).otherwise(F.col(f"combination.{a}")[0]).alias(a) for a in ATTRIBUTES],
        "payments", "failed_payments", "failure_rate", "expected_rate")


#: The same in DuckDB, to follow the clean tables' WITH clause.
FAILURE_HOTSPOTS_DUCKDB = """
, combinations AS (
    SELECT [transaction_type] AS a, [channel] AS b, [branch] AS c, [city] AS d, [account_type] AS e, COUNT(*)::BIGINT AS n,
           COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS f, f / n AS rate
    FROM transactions JOIN customers USING (customer_id) GROUP BY CUBE (a, b, c, d, e)
)
SELECT CASE WHEN x.a IS NULL THEN '*' ELSE x.a[1] END AS transaction_type, CASE WHEN x.b IS NULL THEN '*' ELSE x.b[1] END AS channel,
       CASE WHEN x.c IS NULL THEN '*' ELSE x.c[1] END AS branch, CASE WHEN x.d IS NULL THEN '*' ELSE x.d[1] END AS city,
       CASE WHEN x.e IS NULL THEN '*' ELSE x.e[1] END AS account_type,
       x.n AS payments, x.f AS failed_payments, x.rate AS failure_rate, max(p.rate) AS expected_rate
FROM combinations x JOIN combinations p
  ON (p.a IS NULL OR p.a IS NOT DISTINCT FROM x.a) AND (p.b IS NULL OR p.b IS NOT DISTINCT FROM x.b)
 AND (p.c IS NULL OR p.c IS NOT DISTINCT FROM x.c) AND (p.d IS NULL OR p.d IS NOT DISTINCT FROM x.d)
 AND (p.e IS NULL OR p.e IS NOT DISTINCT FROM x.e)
 AND (x.a IS NOT NULL)::INT + (x.b IS NOT NULL)::INT + (x.c IS NOT NULL)::INT + (x.d IS NOT NULL)::INT + (x.e IS NOT NULL)::INT
   = 1 + (p.a IS NOT NULL)::INT + (p.b IS NOT NULL)::INT + (p.c IS NOT NULL)::INT + (p.d IS NOT NULL)::INT + (p.e IS NOT NULL)::INT
WHERE x.n >= 100
GROUP BY ALL
HAVING x.f - x.n * expected_rate > 3 * sqrt(x.n * expected_rate * (1 - expected_rate))
"""
