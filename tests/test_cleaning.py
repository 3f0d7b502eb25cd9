"""Cleaning jobs on hand-built extracts (odd rows included) and against DuckDB."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from table_checks import SMALL, assert_same_rows, duck, duck_rows, rows_of
from ledgerlens import schemas
from ledgerlens.functions import dates, text
from ledgerlens.operators import cleaning
from ledgerlens.operators.cleaning_sql import (
    CLEAN_ACCOUNT_HOLDERS_SQL, CLEAN_PAYMENTS_SQL, CLEAN_TABLES_SQL, CLEANING_SUMMARY_SQL,
    REJECTED_HOLDER_ROWS_SQL, REJECTED_PAYMENT_ROWS_SQL,
)
from ledgerlens.plans import cleaning_jobs
from ledgerlens.sources import SourceTables, TableStore

T0 = dt.datetime(2025, 3, 5, 12, 0)

# Holder extract rows, made up for the test: (customer_id, age, gender, city,
# occupation, account_type, customer_since, extract_file, line_no)
HOLDERS = [
    ("C1", "30", "male", "  delhi  ", None, "savings ", "2021-01-01", "h_01.csv", 1),
    ("C1", "31", "Male", "Mumbai", "Student", "Savings", "2021-01-01", "h_02.csv", 1),   # later copy: ignored
    ("C2", " 45", "FEMALE", "Élanpur", "NA", "Current", "2022-02-02", "h_01.csv", 2),
    ("C2", " 45", "FEMALE", "Élanpur", "NA", "Current", "2022-02-02", "h_01.csv", 2),  # identical delivery
    ("C3", "50", "Other", "Pune", "self-employed", "Salary", "05/03/2021", "h_01.csv", 3),  # day-first: dropped
    ("C4", "22", None, "Pune", "", "Salary", "2020-02-29", "h_01.csv", 4),
    ("C5", "60", "Male", "Pune", "Retired", "Salary", "2021-02-29", "h_01.csv", 5),  # impossible day
]

# Payment extract rows, made up for the test: (transaction_id, customer_id,
# transaction_date, transaction_type, amount, transaction_status, channel, branch,
# extract_file, line_no, received_at)
PAYMENTS = [
    ("T1", "C1", "2025-03-05 10:00:00", "upi ", "100.005", "SUCCESS", "  mobile ", None, "p_01.csv", 1, T0),
    ("T2", "C2", "05/03/2025 10:07", "Card", "2.675", "Failed", "ATM", "nan", "p_01.csv", 2, T0),
    ("T3", "C1", "2025-03-05", "NEFT", "0.004", "Pending", "Branch", " old market branch", "p_01.csv", 3, T0),
    ("T4", "C1", "2025-03-05 10:00:00", "IMPS", "-5", "Success", "Internet", "X", "p_01.csv", 4, T0),
    ("T4", "C1", "2025-03-05 10:00:00", "IMPS", "5", "Success", "Internet", "X", "p_02.csv", 1, T0),  # too late
    ("T5", "C1", "2025-03-05 10:00:00", "UPI", "0", "Success", "Mobile", "X", "p_01.csv", 5, T0),
    ("T6", "C1", "2025-03-05 10:00:00", "UPI", "NA", "Success", "Mobile", "X", "p_01.csv", 6, T0),
    ("T7", "C1", "31/02/2025 10:07", "UPI", "10", "Success", "Mobile", "X", "p_01.csv", 7, T0),
    ("T8", "C3", "2025-03-05 10:00:00", "UPI", "10", "Success", "Mobile", "X", "p_01.csv", 8, T0),  # holder dropped
    ("T9", "C9", "2025-03-05 10:00:00", "UPI", "10", "Success", "Mobile", "X", "p_01.csv", 9, T0),  # never a holder
    ("T1", "C1", "2025-03-05 10:00:00", "upi ", "100.005", "SUCCESS", "  mobile ", None, "p_01.csv", 1, T0),
    ("T10", "C2", "2025-03-06 23:59:59", "atm", "500.0", "success ", "Atm", "", "p_01.csv", 10, T0),
]


@pytest.fixture()
def raw(spark):
    return (spark.createDataFrame(HOLDERS, schemas.RAW_HOLDERS), spark.createDataFrame(PAYMENTS, schemas.RAW_PAYMENTS))


def test_clean_holders_rules(raw):
    holders = {r["customer_id"]: r for r in cleaning.clean_holders(raw[0]).collect()}
    assert sorted(holders) == ["C1", "C2", "C4"]
    c1 = holders["C1"]
    assert (c1.age, c1.gender, c1.city, c1.occupation, c1.account_type) == (
        30, "Male", "Delhi", "Other / Unspecified", "Savings")
    assert holders["C2"].occupation == "Other / Unspecified" and holders["C2"].age == 45
    assert holders["C4"].gender is None and holders["C4"].customer_since == dt.date(2020, 2, 29)


def test_clean_payments_rules(raw):
    holders = cleaning.clean_holders(raw[0])
    got = {r["transaction_id"]: r for r in cleaning.clean_payments(raw[1], holders).collect()}
    assert sorted(got) == ["T1", "T10", "T2", "T3"]
    assert got["T1"].transaction_type == "UPI" and got["T1"].transaction_status == "Success"
    assert got["T1"].channel == "Mobile" and got["T1"].branch == "Digital / Central Processing"
    assert got["T1"].amount == Decimal("100.00")
    assert got["T2"].amount == Decimal("2.68") and got["T2"].channel == "Atm"
    assert got["T2"].transaction_date == dt.datetime(2025, 3, 5, 10, 7)
    assert got["T3"].amount == Decimal("0.00") and got["T3"].branch == "Old Market Branch"
    assert got["T3"].transaction_date == dt.datetime(2025, 3, 5)
    assert got["T10"].amount == Decimal("500.00") and got["T10"].branch == "Digital / Central Processing"


def test_rejections_and_summary_obey_the_laws(raw):
    holders = cleaning.clean_holders(raw[0])
    rejected = {(r.transaction_id, r.extract_file, r.line_no): r.reason
                for r in cleaning.rejected_payments(raw[1], holders).collect()}
    assert rejected[("T4", "p_01.csv", 4)] == "invalid_amount"
    assert rejected[("T4", "p_02.csv", 1)] == "duplicate"
    assert rejected[("T5", "p_01.csv", 5)] == "invalid_amount"
    assert rejected[("T6", "p_01.csv", 6)] == "missing_amount"
    assert rejected[("T7", "p_01.csv", 7)] == "bad_date"
    assert rejected[("T8", "p_01.csv", 8)] == "unknown_holder"
    assert rejected[("T9", "p_01.csv", 9)] == "unknown_holder"
    assert rejected[("T1", "p_01.csv", 1)] == "duplicate"   # identical copy of a kept row
    assert cleaning.rejected_payments(raw[1], holders).count() + 4 == len(PAYMENTS)
    summary = {r.table_name: r for r in cleaning.cleaning_summary(*raw).collect()}
    c, t = summary["customers"], summary["transactions"]
    assert (c.rows_in, c.duplicates, c.removed_duplicates, c.bad_dates, c.rows_out) == (7, 1, 2, 2, 3)
    assert (t.rows_in, t.removed_duplicates, t.invalid_amounts, t.missing_amounts, t.bad_dates, t.orphans,
            t.rows_out) == (12, 2, 2, 1, 1, 2, 4)
    for row in (c, t):
        assert row.rows_out == (row.rows_in - row.removed_duplicates - row.invalid_amounts - row.missing_amounts
                                - row.bad_dates - row.orphans)


def test_rejected_holders_law(raw):
    rejected = cleaning.rejected_holders(raw[0]).collect()
    assert sorted((r.customer_id, r.reason) for r in rejected) == [
        ("C1", "duplicate"), ("C2", "duplicate"), ("C3", "bad_date"), ("C5", "bad_date")]


def test_kept_holder_without_integer_age_fails_the_job(spark):
    rows = [("C1", "thirty", "Male", "Pune", "Student", "Savings", "2021-01-01", "h.csv", 1)]
    holders = cleaning.clean_holders(spark.createDataFrame(rows, schemas.RAW_HOLDERS))
    with pytest.raises(PySparkException, match="non-integer age"):
        holders.collect()
    dropped = cleaning.clean_holders(spark.createDataFrame(rows, schemas.RAW_HOLDERS), on_bad_age="drop")
    assert dropped.count() == 0


def test_later_copy_with_bad_age_does_not_fail(spark):
    rows = [("C1", "30", "Male", "Pune", "Student", "Savings", "2021-01-01", "h.csv", 1),
            ("C1", None, "Male", "Pune", "Student", "Savings", "2021-01-01", "h.csv", 2)]
    assert cleaning.clean_holders(spark.createDataFrame(rows, schemas.RAW_HOLDERS)).count() == 1


def test_recleaning_changes_only_zero_amounts(raw, spark):
    holders = cleaning.clean_holders(raw[0])
    first = cleaning.clean_payments(raw[1], holders)
    as_raw = first.select(
        "transaction_id", "customer_id", F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
        "transaction_type", F.col("amount").cast("string").alias("amount"), "transaction_status", "channel", "branch",
        F.lit("again.csv").alias("extract_file"), F.lit(1).cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    again = cleaning.clean_payments(as_raw, holders)
    # 0.004 cleans to 0.00, which is no longer a positive amount the second time.
    assert [tuple(r) for r in cleaning.roundtrip_differences(first, again).collect()] == [("T3", "dropped")]


@pytest.mark.parametrize("name,sql", [
    ("holders", CLEAN_ACCOUNT_HOLDERS_SQL), ("payments", CLEAN_PAYMENTS_SQL), ("summary", CLEANING_SUMMARY_SQL),
    ("rejected_payments", REJECTED_PAYMENT_ROWS_SQL), ("rejected_holders", REJECTED_HOLDER_ROWS_SQL),
])
def test_cleaning_matches_duckdb(spark, name, sql):
    src = SourceTables(spark, SMALL)
    holders = cleaning.clean_holders(src.raw_holders())
    mine = {
        "holders": holders,
        "payments": cleaning.clean_payments(src.raw_payments(), holders),
        "summary": cleaning.cleaning_summary(src.raw_holders(), src.raw_payments()),
        "rejected_payments": cleaning.rejected_payments(src.raw_payments(), holders),
        "rejected_holders": cleaning.rejected_holders(src.raw_holders()),
    }[name]
    assert_same_rows(rows_of(mine), duck_rows(duck(SMALL), CLEAN_TABLES_SQL + sql))


def test_hot_keys_keep_one_copy_and_quarantine_the_rest(spark):
    # Made-up extract: one line delivered 1,000 times, one payment re-sent on 50 lines,
    # and one holder owning most payments.
    holders = spark.createDataFrame(
        [("H1", "30", "Male", "Pune", "Student", "Savings", "2021-01-01", "h.csv", 1),
         ("H2", "40", "Female", "Agra", "Retired", "Salary", "2021-01-01", "h.csv", 2)],
        schemas.RAW_HOLDERS,
    )
    line = ("HOT", "H1", "2025-03-05 10:00:00", "UPI", "10.00", "Success", "Mobile", "B", "p1.csv", 1, T0)
    resent = [("RE", "H1", "2025-03-05 10:00:00", "UPI", str(i + 1), "Success", "Mobile", "B", f"p{i + 2:03d}.csv", 1, T0)
              for i in range(50)]
    others = [(f"T{i}", "H1" if i % 4 else "H2", "2025-03-05 10:00:00", "UPI", "5", "Failed", "Mobile", "B", "p1.csv",
               i + 2, T0) for i in range(400)]
    raw = spark.createDataFrame([line] * 1000 + resent + others, schemas.RAW_PAYMENTS)
    clean_h = cleaning.clean_holders(holders)
    clean = cleaning.clean_payments(raw, clean_h)
    kept = {r.transaction_id: r for r in clean.collect()}
    assert len(kept) == 402 and kept["RE"].amount == Decimal("1.00")
    rejected = cleaning.rejected_payments(raw, clean_h)
    by_id = {r[0]: r[1] for r in rejected.groupBy("transaction_id").count().collect()}
    assert by_id == {"HOT": 999, "RE": 49}
    assert clean.count() + rejected.count() == raw.count()
    summary = {r.table_name: r for r in cleaning.cleaning_summary(holders, raw).collect()}["transactions"]
    assert (summary.rows_in, summary.removed_duplicates, summary.rows_out) == (1450, 1048, 402)


def test_filters_on_cleaned_lines_do_not_parse_them_again(spark):
    # Made up for the test.
    values = ("T1", "C1", " 05/03/2026 10:20 ", "upi", "1.005", "success", "app", None, "a.csv", 1, dt.datetime(2026, 3, 5))
    lines = spark.createDataFrame([values], schemas.RAW_PAYMENTS)
    kept = cleaning.clean_payment_lines(lines).filter(F.col(cleaning.REASON).isNull() & (F.col("transaction_date") > "2026-01-01"))
    assert [(r.transaction_date, float(r.amount)) for r in kept.collect()] == [(dt.datetime(2026, 3, 5, 10, 20), 1.0)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(dates.ISO_DATETIME) == 1


def test_generated_code_leaves_room_for_the_reports(spark, capsys):
    # The JVM compiles methods of up to 8,000 bytes; a report's own steps join the cleaning in one method.
    cleaning.clean_payment_lines(spark.createDataFrame(PAYMENTS, schemas.RAW_PAYMENTS)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 4000


def test_missing_spelling_that_looks_like_a_title(spark):
    raw = spark.createDataFrame([("None",), ("Nonesuch",), ("NA",), (None,), ("self-employed",)], "c string")
    assert [r.c for r in text.with_clean_titles(raw, {"c": None}).collect()] == [None, "Nonesuch", None, None, "Self-Employed"]


def test_quarantine_looks_for_copies_among_rejected_lines_only(spark, fresh_store, capsys):
    # Made up for the test: a line delivered three times, rejected twice as a copy, beside a good one.
    raw = spark.createDataFrame([("T1", "a", 1, "x")] * 3 + [("T2", "a", 2, "y")], "k string, extract_file string, line_no bigint, v string")
    reasons = spark.createDataFrame([("T1", "a", 1, "duplicate")] * 2, "k string, extract_file string, line_no bigint, reason string")
    stored = []

    class Kept(TableStore):
        def replace(self, table, df, partition_by=None):
            stored.append(df)
            return super().replace(table, df, partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cleaning_jobs, "store", lambda session: Kept(session, fresh_store))
        got = cleaning_jobs.store_quarantine(spark, "quarantine_test", reasons, raw, "k")
    assert [tuple(r) for r in got.collect()] == [("T1", "a", 1, "duplicate")] * 2
    assert [r.v for r in stored[0].collect()] == ["x", "x"]
    stored[0].explain()
    plan = capsys.readouterr().out
    # The aggregation that drops copies stands above the join.
    assert "first(v" in plan and plan.index("first(v") < plan.index("Join")
