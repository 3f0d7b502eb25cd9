"""Insight cards: the facts behind them and their plain-text rendering.

Facts are derived from already aggregated, per-scope tables (KPIs, a long
breakdown table, segment summary and city distribution), keyed by a scope column,
so the same code serves the whole data set and every saved view at once. Each
"top" pick is a row_number over a handful of groups; ties go to the
alphabetically first subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import money_half_even, pct
from ..functions.segments import HIGH_VALUE, INACTIVE

FACT_COLUMNS = ("rank", "insight", "severity", "subject", "count", "amount", "pct")

# Failure rate (percent) above which the worst channel is flagged as a warning.
FAILURE_WARNING_PCT = 7.0


def _first(df: DataFrame, key: str, metric: Column, subject: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(metric.desc(), F.col(subject).asc_nulls_last())
    return df.withColumn("_pick", F.row_number().over(order)).filter(F.col("_pick") == 1).drop("_pick")


def _fact(df: DataFrame, key: str, ordinal: int, insight: str, severity: Column, subject: Column,
          count: Column, amount: Column, share: Column) -> DataFrame:
    return df.select(
        key,
        F.lit(ordinal).alias("ordinal"),
        F.lit(insight).alias("insight"),
        severity.alias("severity"),
        subject.cast("string").alias("subject"),
        count.cast("bigint").alias("count"),
        amount.cast("double").alias("amount"),
        share.cast("double").alias("pct"),
    )


def insight_facts(kpis: DataFrame, breakdowns: DataFrame, segments: DataFrame, cities: DataFrame,
                  key: str = "scope") -> DataFrame:
    """Ranked insight facts per scope.

    kpis: key, total_transactions, total_customers; breakdowns: key, dimension,
    value, txn_count, success_count, success_sum, failed_count; segments: key,
    segment, customer_count, total_segment_spend, pct_of_customers; cities: key,
    city, city_customers.
    """
    null_d = F.lit(None).cast("double")
    totals = kpis.select(key, "total_transactions", "total_customers")

    types = breakdowns.filter(F.col("dimension") == "transaction_type").join(totals, key)
    dominant = _fact(
        _first(types, key, F.col("txn_count"), "value"), key, 1, "dominant_type", F.lit("info"),
        F.col("value"), F.col("txn_count"), null_d,
        F.bround(pct(F.col("txn_count"), F.col("total_transactions")), 1),
    )

    branches = breakdowns.filter((F.col("dimension") == "branch") & (F.col("success_count") > 0)).withColumn(
        "all_success", F.sum("success_sum").over(Window.partitionBy(key))
    )
    top_branch = _fact(
        _first(branches, key, F.col("success_sum"), "value"), key, 2, "top_branch", F.lit("success"),
        F.col("value"), F.lit(None), money_half_even(F.col("success_sum")),
        F.when(F.col("all_success") > 0, F.bround(pct(F.col("success_sum"), F.col("all_success")), 1)).otherwise(
            F.lit(0.0)
        ),
    )

    channels = breakdowns.filter(F.col("dimension") == "channel").withColumn(
        "rate", F.col("failed_count").cast("double") / F.col("txn_count")
    )
    worst = _first(channels, key, F.col("rate"), "value")
    worst_channel = _fact(
        worst, key, 3, "worst_channel",
        F.when(F.col("failed_count") * 100 > F.col("txn_count") * FAILURE_WARNING_PCT, F.lit("warning")).otherwise(
            F.lit("info")
        ),
        F.col("value"), F.col("failed_count"), null_d, F.bround(F.col("rate") * 100, 2),
    )

    high = _fact(
        segments.filter(F.col("segment") == HIGH_VALUE), key, 4, "high_value_concentration", F.lit("success"),
        F.col("segment"), F.col("customer_count"), F.col("total_segment_spend"), F.col("pct_of_customers"),
    )

    city_rows = cities.join(totals, key)
    top_city = _fact(
        _first(city_rows, key, F.col("city_customers"), "city"), key, 5, "top_city", F.lit("info"),
        F.col("city"), F.col("city_customers"), null_d,
        F.bround(pct(F.col("city_customers"), F.col("total_customers")), 1),
    )

    dormancy = _fact(
        segments.filter((F.col("segment") == INACTIVE) & (F.col("customer_count") > 0)), key, 6, "dormancy",
        F.lit("warning"), F.col("segment"), F.col("customer_count"), null_d, F.col("pct_of_customers"),
    )

    facts = (
        dominant.unionByName(top_branch).unionByName(worst_channel).unionByName(high)
        .unionByName(top_city).unionByName(dormancy)
    )
    active_scopes = totals.filter(F.col("total_transactions") > 0).select(key)
    facts = facts.join(active_scopes, key, "left_semi")
    empty = _fact(
        totals.filter(F.col("total_transactions") == 0), key, 0, "no_transactions", F.lit("info"),
        F.lit(None), F.lit(None), null_d, null_d,
    )
    ranked = facts.unionByName(empty).withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy("ordinal")).cast("int")
    )
    return ranked.select(key, *FACT_COLUMNS).orderBy(key, "rank")


def _grouped(n: Column) -> Column:
    return F.format_number(n, 0)


def _money(n: Column) -> Column:
    return F.concat(F.lit("₹"), F.format_number(n, 2))


def render_insights(facts: DataFrame, kpis: DataFrame, key: str = "scope") -> DataFrame:
    """Turn facts into (rank, type, title, message) cards as the dashboard shows them."""
    df = facts.join(kpis.select(key, "failed_rate", "total_value"), key, "left")
    spend_share = F.bround(F.try_divide(F.col("amount") * 100, F.col("total_value")), 1)
    subject, count, amount, share = F.col("subject"), F.col("count"), F.col("amount"), F.col("pct")
    insight = F.col("insight")
    share_text = F.concat(share.cast("string"), F.lit(" %"))
    cards = {
        "no_transactions": (F.lit("Nothing to report"), F.lit("This selection holds no payments.")),
        "dominant_type": (F.concat(F.lit("Most used: "), subject), F.concat(
            _grouped(count), F.lit(" payments were made by "), subject, F.lit(", a share of "), share_text, F.lit("."))),
        "top_branch": (F.concat(subject, F.lit(" books the most money")), F.concat(
            F.lit("Settled payments there add up to "), _money(amount), F.lit(", or "), share_text, F.lit(" of the total."))),
        "worst_channel": (F.concat(F.lit("Failures by channel: "), subject), F.concat(
            _grouped(count), F.lit(" payments failed here, "), F.format_number(share, 2),
            F.lit(" % of the channel; all channels together fail at "), F.col("failed_rate").cast("string"), F.lit(" %."))),
        "high_value_concentration": (F.lit("Big spenders"), F.concat(
            _grouped(count), F.lit(" holders ("), share_text, F.lit(") spent "), _money(amount), F.lit(", which is "),
            F.coalesce(spend_share, F.lit(0.0)).cast("string"), F.lit(" % of all settled money."))),
        "top_city": (F.concat(F.lit("Home of most holders: "), subject), F.concat(
            _grouped(count), F.lit(" holders live in "), subject, F.lit(", "), share_text, F.lit(" of them all."))),
        "dormancy": (F.concat(_grouped(count), F.lit(" holders without a payment")), F.concat(
            F.lit("No payment of theirs went through in this selection; they are "), share_text, F.lit(" of the holders."))),
    }
    title = F.coalesce(*[F.when(insight == name, card[0]) for name, card in cards.items()])
    message = F.coalesce(*[F.when(insight == name, card[1]) for name, card in cards.items()])
    return df.select(key, "rank", F.col("severity").alias("type"), title.alias("title"), message.alias("message")) \
        .orderBy(key, "rank")
