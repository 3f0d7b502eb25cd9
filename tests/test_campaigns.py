"""Control groups, and combinations that fail too often."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from table_checks import SMALL, rows_of
from ledgerlens.operators import campaigns, hotspots
from ledgerlens.operators.campaigns import with_controls
from ledgerlens.plans import reports
from ledgerlens.plans.common import clean_tables


def test_every_stratum_holds_back_a_tenth(spark):
    sizes = {("a", None): 4, ("b", None): 5, (None, None): 14, (None, "x"): 15, ("a", "x"): 2_000}
    rows = [(f"C{i}-{s}-{t}", s, t) for (s, t), n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, s string, t string")
    drawn = rows_of(with_controls(df, ["s", "t"], "id"))
    assert Counter((s, t) for _, s, t, held in drawn if held) == {("b", None): 1, (None, None): 1, (None, "x"): 2, ("a", "x"): 200}
    assert len(drawn) == len(rows)
    assert rows_of(with_controls(df.orderBy(F.desc("id")).repartition(3), ["s", "t"], "id")) == drawn
    assert rows_of(with_controls(df, ["s", "t"], "id", seed=2)) != drawn


def test_campaign_lists_quiet_holders_once(spark, fresh_store):
    got = reports.reengagement_campaign(spark, SMALL)
    assert got.columns == ["customer_id", "segment", "city", "first_upi", "control"]
    quiet = reports.customer_segments(spark, SMALL).filter(F.col("segment").isin(*campaigns.QUIET_SEGMENTS))
    assert rows_of(got.select("customer_id", "segment", "city")) == rows_of(quiet.select("customer_id", "segment", "city"))
    _, payments = clean_tables(spark, SMALL)
    upi = {r.customer_id for r in payments.filter("transaction_status = 'Success' and transaction_type = 'UPI'").collect()}
    assert all(r.first_upi == (r.customer_id not in upi) for r in got.collect())


def test_a_fault_is_listed_where_it_lies(spark):
    """One channel fails in one city; a missing branch is a value, not an open attribute."""
    holders = spark.createDataFrame([("C1", "North", "Savings"), ("C2", "South", "Savings")], "customer_id string, city string, account_type string")
    payments = spark.range(4_000).select(
        F.concat(F.lit("C"), F.col("id") % 2 + 1).alias("customer_id"), F.lit("UPI").alias("transaction_type"),
        F.when(F.col("id") % 4 < 2, "Mobile").otherwise("Web").alias("channel"), F.lit(None).cast("string").alias("branch"),
        F.when((F.col("id") % 4 == 0) & (F.col("id") % 5 < 2) | (F.col("id") % 50 == 7), "Failed").otherwise("Success").alias("transaction_status"))
    found = {tuple(r)[:5] for r in hotspots.failure_hotspots(holders, payments).collect()}
    assert ("*", "Mobile", "*", "North", "*") in found and ("*", "Web", "*", "North", "*") not in found
    assert ("*", "*", None, "*", "*") not in found
