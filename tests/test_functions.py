"""Column rules on literal rows with literal answers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from ledgerlens.functions import dates, money, segments, text


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_title_case_follows_letters_not_spaces(spark):
    values = ["  delhi ", "self-employed", "digital / central PROCESSING", "ATM", " o'brien\t", "3rd st", "", None,
              "élanpur", "KESTREL BAY ", "nava-kund"]
    got = [r[0] for r in one_col(spark, values).select(text.clean_title("v")).collect()]
    assert got == ["Delhi", "Self-Employed", "Digital / Central Processing", "Atm", "O'Brien", "3Rd St", None, None,
                   "Élanpur", "Kestrel Bay", "Nava-Kund"]


def test_missing_spellings_are_exact_and_defaults_apply_before_title(spark):
    values = ["NA", "N/A", "null", "NULL", "nan", "NaN", "None", "", None, " na ", "none"]
    got = [r[0] for r in one_col(spark, values).select(text.clean_title("v", "Other / Unspecified")).collect()]
    assert got[:9] == ["Other / Unspecified"] * 9
    assert got[9:] == ["Na", "None"]


def test_strip_removes_unicode_white_space(spark):
    values = ["　x ", "\tx\n", "x" + " " * 45, " x "]
    assert [r[0] for r in one_col(spark, values).select(text.strip("v")).collect()] == ["x"] * 4
    padded = [r[0] for r in one_col(spark, ["a ", "a", "\ta", "a b"]).select(text.is_padded(F.col("v"))).collect()]
    assert padded == [True, False, True, False]


def test_upper_for_types(spark):
    got = [r[0] for r in one_col(spark, ["upi ", " Card\t", "NA"]).select(text.clean_upper("v")).collect()]
    assert got == ["UPI", "CARD", None]


def test_payment_time_layouts(spark):
    values = ["2025-03-05 10:00:00", "05/03/2025 10:07", "25/03/2025 10:07", "31/02/2025 10:07", "junk", None,
              "2025-03-05", " 2025-03-05 10:00:00\t", "2025-03-05 24:00:00", "2025-03-05 10:00:60",
              "00/00/0000 00:00", "pending", "2025-3-5 10:00:00", "NA"]
    got = [r[0] for r in one_col(spark, values).select(dates.parse_payment_time("v")).collect()]
    assert got == [
        dt.datetime(2025, 3, 5, 10, 0), dt.datetime(2025, 3, 5, 10, 7), dt.datetime(2025, 3, 25, 10, 7),
        None, None, None, dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 5, 10, 0), None, None, None, None, None, None,
    ]
    month_first = [r[0] for r in one_col(spark, ["05/03/2025 10:07", "25/03/2025 10:07"])
                   .select(dates.parse_payment_time("v", "month_first")).collect()]
    assert month_first == [dt.datetime(2025, 5, 3, 10, 7), None]


def test_opening_day_must_be_exact_iso(spark):
    values = ["2024-02-29", "2025-02-29", "2025-02-08 00:00:00", "27/03/2025", "not a date", None, " 2021-11-24"]
    got = [r[0] for r in one_col(spark, values).select(dates.parse_iso_day("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2021, 11, 24)]


def test_date_format_classes(spark):
    values = ["2025-03-05 10:00:00", "05/03/2025 10:07", "2025-03-05", None, "NA", "31/02/2025 10:07", "pending"]
    got = [r[0] for r in one_col(spark, values).select(dates.date_format_class(F.col("v"))).collect()]
    assert got == ["iso_datetime", "day_first", "iso_date", "missing", "missing", "unparseable", "unparseable"]


def test_cleaning_rounding_is_rint_on_cents(spark):
    values = ["2.675", "1.005", "0.125", "1234.565", "0.004", "0.005", "500.0", " 7 "]
    df = one_col(spark, values).select(money.round_cents_half_even(money.parse_amount("v")))
    assert [r[0] for r in df.collect()] == [Decimal(x) for x in
                                            ["2.68", "1.00", "0.12", "1234.56", "0.00", "0.00", "500.00", "7.00"]]


def test_amount_text_must_be_decimal(spark):
    values = ["1e3", "Infinity", "NaN", "abc", "", "-5", "+5", ".5", "00000000000000000500.00"]
    got = [r[0] for r in one_col(spark, values).select(money.parse_amount("v")).collect()]
    assert got == [None, None, None, None, None, -5.0, 5.0, 0.5, 500.0]


def test_amount_too_large_for_its_column_fails(spark):
    amount = money.round_cents_half_even(money.parse_amount("v"))
    with pytest.raises(ArithmeticException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        one_col(spark, ["12345678901234567"]).select(amount).collect()


def test_report_rounding_is_half_up(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["2.675", "1.005", "0.125", "1234.565", "0.005"]],
                               "v decimal(18,3)")
    assert [r[0] for r in df.select(money.money_half_up(F.col("v"))).collect()] == [2.68, 1.01, 0.13, 1234.57, 0.01]


def test_indian_currency_text(spark):
    values = [12345678.9, -123456.0, 99999.6, None, 0.0, 1012.5, 2.5, 100000.0, 1e12]
    got = [r[0] for r in one_col(spark, values, "double").select(money.inr_text(F.col("v"))).collect()]
    assert got == ["₹1.23 Cr", "₹-1.23 Lakh", "₹100,000", "₹0", "₹0", "₹1,012", "₹2", "₹1.00 Lakh",
                   "₹100000.00 Cr"]


@pytest.mark.parametrize("spend,freq,expected", [
    (0, 0, "Inactive"), (0.00, 1, "Inactive"), (4999.99, 2, "Low Activity"), (4999.99, 3, "Regular"),
    (5000, 1, "Regular"), (39999.99, 9, "Regular"), (40000, 1, "Regular"), (40000, 4, "Regular"),
    (40000, 5, "High Value"),
])
def test_segment_rule_boundaries(spark, spend, freq, expected):
    df = spark.createDataFrame([(Decimal(str(spend)), freq)], "s decimal(18,2), f bigint")
    assert df.select(segments.segment_of(F.col("s"), F.col("f"))).first()[0] == expected


def test_segment_thresholds_are_parameters(spark):
    rule = segments.SegmentRule(high_value_spend=800000, regular_spend=100000)
    df = spark.createDataFrame([(Decimal("40000"), 5)], "s decimal(18,2), f bigint")
    assert df.select(segments.segment_of(F.col("s"), F.col("f"), rule)).first()[0] == "Regular"


def _python_parse(s):
    """Brute-force reading of one payment time with the standard library."""
    if s is None or s in text.NULL_TOKENS:
        return None
    s = s.strip(text.WHITE_SPACE)
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
                         (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}", "%d/%m/%Y %H:%M"),
                         (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, s, flags=re.ASCII):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


_num = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
_times = st.one_of(
    st.tuples(st.integers(1990, 2030), _num, _num, _num, _num, _num).map(lambda t: f"{t[0]}-{t[1]}-{t[2]} {t[3]}:{t[4]}:{t[5]}"),
    st.tuples(_num, _num, st.integers(1990, 2030), _num, _num).map(lambda t: f"{t[0]}/{t[1]}/{t[2]} {t[3]}:{t[4]}"),
    st.tuples(st.integers(1990, 2030), _num, _num).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.text(alphabet="0123456789-/: ", max_size=19),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_times, min_size=40, max_size=80))
def test_payment_time_agrees_with_strptime(spark, values):
    # Made-up time strings: valid and impossible days, hours and seconds out of range.
    got = [r[0] for r in one_col(spark, values).select(dates.parse_payment_time("v")).collect()]
    assert got == [_python_parse(v) for v in values]


def _inr_python(v):
    """The currency rule written with Python's own number formatting."""
    if v is None:
        return "₹0"
    if abs(v) >= 10_000_000:
        return f"₹{v / 10_000_000:.2f} Cr"
    if abs(v) >= 100_000:
        return f"₹{v / 100_000:.2f} Lakh"
    return f"₹{v:,.0f}"


_amounts = st.one_of(
    st.floats(min_value=0, max_value=1e9, allow_nan=False),
    st.integers(min_value=0, max_value=10**9).map(lambda n: n / 100),
    st.sampled_from([99_999.5, 99_999.49, 100_000.0, 9_999_999.99, 10_000_000.0, 2.5, 3.5, 1012.5, 0.5]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_amounts, min_size=40, max_size=80))
def test_indian_currency_text_agrees_with_python_formatting(spark, values):
    got = [r[0] for r in one_col(spark, values, "double").select(money.inr_text(F.col("v"))).collect()]
    assert got == [_inr_python(v) for v in values]


def test_titles_of_several_columns_follow_the_same_rule(spark):
    rows = [("None", " KESTREL  bay", None), ("Old Market", "o'brien", "NA"), ("A b", "İzmir\u2003", "\u00a0"), ("x\x7f", "Ab\n", "Ab")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    together = text.with_clean_titles(df, {"a": None, "b": None, "c": "no branch"}).collect()
    assert together == df.select(text.clean_title("a").alias("a"), text.clean_title("b").alias("b"), text.clean_title("c", "no branch").alias("c")).collect()
    assert [tuple(r) for r in together][:2] == [(None, "Kestrel  Bay", "No Branch"), ("Old Market", "O'Brien", "No Branch")]
    assert tuple(together[3]) == ("X\x7f", "Ab", "Ab")
