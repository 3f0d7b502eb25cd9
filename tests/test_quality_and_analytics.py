"""Quality reports and analytics checked against brute-force pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from table_checks import SMALL, rows_of
from ledgerlens import schemas
from ledgerlens.functions.text import NULL_TOKENS, WHITE_SPACE
from ledgerlens.operators import clusters, quality, segments, trends
from ledgerlens.operators.ordering import with_global_position
from ledgerlens.plans.common import clean_tables
from ledgerlens.sources import SourceTables


def _raw_pandas(spark):
    src = SourceTables(spark, SMALL)
    return src, src.raw_holders().toPandas(), src.raw_payments().toPandas()


def test_duplicate_report_matches_brute_force(spark):
    src, _, pay = _raw_pandas(spark)
    got = {r.transaction_id: r for r in quality.duplicate_payment_report(src.raw_payments()).collect()}
    cols = schemas.PAYMENT_BUSINESS_COLUMNS
    expected = {}
    for tid, grp in pay.groupby("transaction_id"):
        if len(grp) < 2:
            continue
        versions = {tuple(None if pd.isna(v) else v for v in row) for row in grp[cols].itertuples(index=False)}
        first = grp.sort_values(["extract_file", "line_no"]).iloc[0]
        changed = sorted(c for c in cols if c != "transaction_id"
                         and len({None if pd.isna(v) else v for v in grp[c]}) > 1)
        expected[tid] = (len(grp), len(versions), first.extract_file, first.line_no, changed)
    assert set(got) == set(expected)
    for tid, row in got.items():
        assert (row.copies, row.distinct_versions, row.kept_extract_file, row.kept_line_no,
                list(row.changed_columns)) == expected[tid]


def test_raw_column_profile_matches_brute_force(spark):
    src, hold, pay = _raw_pandas(spark)
    got = {(r.table_name, r.column_name): r for r in quality.raw_column_profile(src.raw_holders(), src.raw_payments()).collect()}
    for table, df, cols in (("account_holders", hold, schemas.HOLDER_BUSINESS_COLUMNS),
                            ("payments", pay, schemas.PAYMENT_BUSINESS_COLUMNS)):
        for c in cols:
            values = [None if pd.isna(v) else v for v in df[c]]
            missing = [v is None or v in NULL_TOKENS for v in values]
            present = [v for v in values if v is not None]
            padded = sum(1 for v in present if v and (v[0] in WHITE_SPACE or v[-1] in WHITE_SPACE))
            r = got[(table, c)]
            assert (r.total_rows, r.null_values, r.padded_values, r.distinct_values) == (
                len(values), sum(missing), padded, len(set(present))), (table, c)


def test_raw_reports_match_duckdb(spark):
    from table_checks import assert_same_rows, duck, duck_rows

    src = SourceTables(spark, SMALL)
    con = duck(SMALL)
    for mine, sql in (
        (quality.raw_column_profile(src.raw_holders(), src.raw_payments()), quality.RAW_COLUMN_PROFILE_DUCKDB),
        (quality.holder_updates(src.raw_holders()), quality.HOLDER_UPDATES_DUCKDB),
        (quality.pending_settlements(src.raw_payments()), quality.PENDING_SETTLEMENTS_DUCKDB),
    ):
        assert mine.columns == list(con.sql(sql).columns)
        assert_same_rows(rows_of(mine), duck_rows(con, sql))


def test_category_map_covers_every_raw_row(spark):
    src = SourceTables(spark, SMALL)
    mapping = quality.category_standardisation_map(src.raw_holders(), src.raw_payments())
    totals = {(r.table_name, r.column_name): r[2] for r in
              mapping.groupBy("table_name", "column_name").agg(F.sum("rows")).collect()}
    assert set(totals.values()) == {src.raw_holders().count(), src.raw_payments().count()}
    padded = mapping.filter(F.col("clean_value") != F.btrim("clean_value", F.lit(WHITE_SPACE))).count()
    assert padded == 0
    atm = mapping.filter((F.col("column_name") == "channel") & (F.col("raw_value") == "ATM")).first()
    assert atm.clean_value == "Atm"


def test_quantiles_are_data_values_within_rank_tolerance(spark):
    _, payments = clean_tables(spark, SMALL)
    got = {r.transaction_type: r for r in trends.amount_quantiles_by_type(payments).collect()}
    pdf = payments.filter(F.col("transaction_status") == "Success").select(
        "transaction_type", F.col("amount").cast("double").alias("a")).toPandas()
    for t, grp in pdf.groupby("transaction_type"):
        values = np.sort(grp["a"].to_numpy())
        n = len(values)
        assert got[t].success_count == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9, (t, q)


def test_approximate_monthly_actives_within_five_percent(spark):
    _, payments = clean_tables(spark, SMALL)
    exact = {r.month: r.active_customers for r in trends.monthly_active_customers(payments).collect()
             if r.active_customers}
    approx = {r.month: r.active_customers_estimate for r in trends.approx_monthly_active_customers(payments).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_spend_concentration_matches_brute_force(spark):
    holders, payments = clean_tables(spark, SMALL)
    seg = segments.customer_segments(holders, payments)
    got = sorted(rows_of(trends.spend_concentration(seg)), key=lambda r: r[0])
    pdf = seg.filter(F.col("frequency") >= 1).select("customer_id", "total_spend").toPandas()
    pdf = pdf.sort_values(["total_spend", "customer_id"], ascending=[False, True]).reset_index(drop=True)
    n = len(pdf)
    pdf["decile"] = [math.ceil(10 * (i + 1) / n) for i in range(n)]
    total = pdf.total_spend.sum()
    running = 0.0
    expected = []
    for d, grp in pdf.groupby("decile"):
        running += grp.total_spend.sum()
        expected.append((d, len(grp), round(grp.total_spend.sum(), 2), round(100 * grp.total_spend.sum() / total, 2),
                         round(100 * running / total, 2)))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2]
        assert all(abs(x - y) <= 0.011 for x, y in zip(a[2:], b[2:]))


def test_global_positions_match_a_sort(spark):
    # Odd rows on purpose: ties on the first key, a null key and a single partition's worth.
    rows = [(i % 7, f"k{i:03d}") for i in range(200)] + [(None, "null-key")]
    df = spark.createDataFrame(rows, "a int, b string")
    got = with_global_position(df, [F.desc_nulls_last("a"), F.asc("b")], partitions=5).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.a, r.b) for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(rows) + 1))


def test_clusters_recover_separated_groups(spark):
    # Three well separated made-up spending profiles; k-means must put held-out
    # members of each profile into the cluster of its training members.
    rng = np.random.default_rng(3)
    rows = []
    for group, (spend, freq, recency) in enumerate([(200_000, 40, 2), (8_000, 4, 60), (300, 1, 400)]):
        for i in range(60):
            rows.append((f"G{group}-{i:02d}", float(spend * rng.uniform(0.8, 1.2)), int(freq + rng.integers(0, 2)),
                         int(recency + rng.integers(0, 5)), group))
    pdf = pd.DataFrame(rows, columns=["customer_id", "total_spend", "frequency", "recency", "group"])
    base = spark.createDataFrame(pdf)
    seg = base.select(
        "customer_id", "total_spend", "frequency",
        F.date_sub(F.lit("2026-09-30").cast("date"), F.col("recency").cast("int")).cast("timestamp_ntz").alias("last_active"),
        F.lit("n/a").alias("segment"),
    )
    is_train = F.substring("customer_id", -2, 2).cast("int") < 40
    fitted = clusters.fit_spend_clusters(seg.filter(is_train), k=3)
    groups = base.select("customer_id", "group")
    train = fitted.assign(seg.filter(is_train)).join(groups, "customer_id").toPandas()
    held = fitted.assign(seg.filter(~is_train)).join(groups, "customer_id").toPandas()
    label = train.groupby("group")["cluster"].agg(lambda s: s.mode()[0]).to_dict()
    accuracy = (held.apply(lambda r: label[r.group] == r.cluster, axis=1)).mean()
    assert accuracy == 1.0
    assert [label[g] for g in (0, 1, 2)] == [1, 2, 3]


def test_pending_settlements_match_brute_force(spark):
    src, _, pay = _raw_pandas(spark)
    got = {r.transaction_id: r for r in quality.pending_settlements(src.raw_payments()).collect()}
    status = pay["transaction_status"].map(lambda v: None if v is None or v in NULL_TOKENS else v.strip().title())
    pay = pay.assign(status=status).sort_values(["transaction_id", "extract_file", "line_no"])
    expected = {}
    for tid, grp in pay.groupby("transaction_id"):
        first = grp.iloc[0]
        settled = grp[grp.status.isin(["Success", "Failed"])]
        if first.status == "Pending" and len(settled):
            s = settled.iloc[0]
            hours = (s.received_at - first.received_at).total_seconds() / 3600
            expected[tid] = (s.status, s.extract_file, round(hours, 2))
    assert {t: (r.settled_status, r.settled_extract_file, r.settlement_hours) for t, r in got.items()} == expected


def test_holder_updates_match_brute_force(spark):
    src, hold, _ = _raw_pandas(spark)
    got = {r.customer_id: r for r in quality.holder_updates(src.raw_holders()).collect()}

    def clean(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) or v in NULL_TOKENS else v.strip(WHITE_SPACE).title()

    def as_int(v):
        try:
            return int(clean(v))
        except (TypeError, ValueError):
            return None

    def as_day(v):
        import datetime as dt
        import re

        text_value = clean(v)
        if text_value is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text_value, flags=re.ASCII):
            return None
        try:
            return dt.date.fromisoformat(text_value)
        except ValueError:
            return None

    fields = {"gender": clean, "city": clean, "account_type": clean,
              "occupation": lambda v: clean(v) or "Other / Unspecified", "age": as_int, "customer_since": as_day}
    expected = {}
    for cid, grp in hold.sort_values(["extract_file", "line_no"]).groupby("customer_id"):
        first, last = grp.iloc[0], grp.iloc[-1]
        changed = [f for f in quality.UPDATABLE_HOLDER_FIELDS if fields[f](first[f]) != fields[f](last[f])]
        if changed:
            expected[cid] = (len(grp), changed)
    assert {c: (r.copies, list(r.changed_fields)) for c, r in got.items()} == expected


def test_learned_clusters_are_reproducible(spark):
    from ledgerlens.plans import clustering

    first = rows_of(clustering.learned_spend_clusters(spark, SMALL).select("customer_id", "cluster"))
    again = rows_of(clustering.learned_spend_clusters(spark, SMALL).select("customer_id", "cluster"))
    assert first == again
    assert {c for _, c in first} <= {1, 2, 3, 4}


def test_raw_column_profile_sends_no_names_and_matches_no_patterns(spark, capsys):
    src = SourceTables(spark, SMALL)
    quality.raw_column_profile(src.raw_holders(), src.raw_payments()).explain()
    plan = capsys.readouterr().out
    assert "RLIKE" not in plan and "hashpartitioning(cell" in plan
