"""Insight facts and cards on hand-built clean tables: ties, thresholds, empty scopes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions import text
from ledgerlens.operators import insights
from ledgerlens.plans import reports

T = dt.datetime(2025, 3, 5, 10, 0)


def _tables(spark, payments, holders):
    h = spark.createDataFrame(holders, schemas.CLEAN_HOLDERS)
    p = spark.createDataFrame(payments, schemas.CLEAN_PAYMENTS)
    return h, p


def _holder(cid, city):
    return (cid, 30, "Male", city, "Student", "Savings", dt.date(2021, 1, 1))


def _payment(tid, cid, status, amount, channel, branch, kind="UPI"):
    return (tid, cid, T, kind, Decimal(amount), status, channel, branch)


def facts_of(spark, payments, holders):
    kpis, breakdowns, seg, cities = reports._global_inputs(*_tables(spark, payments, holders))
    facts = insights.insight_facts(kpis, breakdowns, seg, cities, key="scope")
    return {r.insight: r for r in facts.collect()}, insights.render_insights(facts, kpis, key="scope").collect()


def test_ties_go_to_the_alphabetically_first_subject(spark):
    holders = [_holder("C1", "Pune"), _holder("C2", "Agra"), _holder("C3", "Zira")]
    payments = [
        _payment("T1", "C1", "Success", "100.00", "Mobile", "Beta Branch"),
        _payment("T2", "C2", "Success", "100.00", "Internet", "Alpha Branch"),
        _payment("T3", "C1", "Failed", "5.00", "Mobile", "Beta Branch"),
        _payment("T4", "C2", "Failed", "5.00", "Internet", "Alpha Branch"),
    ]
    facts, cards = facts_of(spark, payments, holders)
    assert facts["top_branch"].subject == "Alpha Branch"
    assert facts["top_branch"].pct == 50.0 and facts["top_branch"].amount == 100.0
    assert facts["worst_channel"].subject == "Internet" and facts["worst_channel"].pct == 50.0
    assert facts["worst_channel"].severity == "warning"
    assert facts["top_city"].subject == "Agra" and facts["top_city"]["count"] == 1
    assert facts["dominant_type"].subject == "UPI" and facts["dominant_type"].pct == 100.0
    assert [c.rank for c in cards] == list(range(1, len(cards) + 1))
    assert cards[0].title == "Most used: UPI"


def test_failure_threshold_is_exclusive(spark):
    holders = [_holder("C1", "Pune")]
    at = [_payment(f"T{i}", "C1", "Failed" if i < 7 else "Success", "10.00", "Mobile", "B") for i in range(100)]
    facts, _ = facts_of(spark, at, holders)
    assert facts["worst_channel"].pct == 7.0 and facts["worst_channel"].severity == "info"
    above = [_payment(f"T{i}", "C1", "Failed" if i < 701 else "Success", "10.00", "Mobile", "B") for i in range(10000)]
    facts, _ = facts_of(spark, above, holders)
    assert facts["worst_channel"].pct == 7.01 and facts["worst_channel"].severity == "warning"


def test_segment_facts_and_missing_success(spark):
    holders = [_holder("C1", "Pune"), _holder("C2", "Pune")]
    payments = [_payment("T1", "C1", "Pending", "10.00", "Mobile", "B")]
    facts, cards = facts_of(spark, payments, holders)
    assert "top_branch" not in facts and "high_value_concentration" not in facts
    assert facts["dormancy"]["count"] == 2 and facts["dormancy"].pct == 100.0
    assert [f.insight for f in sorted(facts.values(), key=lambda r: r.rank)] == [
        "dominant_type", "worst_channel", "top_city", "dormancy"]
    assert cards[-1].title == "2 holders without a payment"


ASCII = st.text(alphabet=st.sampled_from(list("abcXYZ q-/'.3é")), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(ASCII, min_size=20, max_size=40))
def test_title_case_agrees_with_python(spark, values):
    # Made-up strings mixing cases, digits, punctuation and one non-ASCII letter.
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.title_case(F.col("v"))).collect()]
    assert got == [v.title() for v in values]
