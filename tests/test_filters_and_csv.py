"""Ad-hoc filter sets, CSV copies of the clean tables, positional SQL parameters."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from table_checks import SMALL, rows_of
from ledgerlens.operators import cleaning, dashboard
from ledgerlens.operators.filters import FilterSpec
from ledgerlens.plans import storage_jobs
from ledgerlens.plans.common import clean_tables


def test_filters_only_narrow(spark):
    holders, payments = clean_tables(spark, SMALL)
    everything = FilterSpec().apply(holders, payments)
    assert everything[1].count() == payments.count() and everything[0].count() == holders.count()
    since = FilterSpec(start_date=dt.date(2026, 1, 1)).apply(holders, payments)[1].count()
    until = FilterSpec(end_date=dt.date(2025, 12, 31)).apply(holders, payments)[1].count()
    assert since == payments.filter("transaction_date >= '2026-01-01'").count() > 0
    assert since + until == payments.count() and until > 0
    narrowed = FilterSpec(channels=("Mobile",), txn_types=("UPI", "CARD")).apply(holders, payments)[1]
    assert 0 < narrowed.count() < payments.count()
    kpi = dashboard.kpi_summary(*FilterSpec(cities=("Tamsa",)).apply(holders, payments)).first()
    assert kpi.total_customers == holders.filter(F.col("city") == "Tamsa").count()


def test_end_bound_keeps_the_last_second_only(spark):
    rows = [("T1", "C1", dt.datetime(2025, 3, 5, 23, 59, 59)), ("T2", "C1", dt.datetime(2025, 3, 5, 23, 59, 59, 500000)),
            ("T3", "C1", dt.datetime(2025, 3, 6, 0, 0, 0)), ("T4", "C1", dt.datetime(2025, 3, 5, 0, 0, 0))]
    payments = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date timestamp_ntz")
    holders = spark.createDataFrame([("C1", "Pune")], "customer_id string, city string")
    _, scoped = FilterSpec(start_date=dt.date(2025, 3, 5), end_date=dt.date(2025, 3, 5)).apply(holders, payments)
    assert sorted(r.transaction_id for r in scoped.collect()) == ["T1", "T4"]


def test_positional_and_named_parameters(spark):
    holders, payments = clean_tables(spark, SMALL)
    tables = {"customers": holders, "transactions": payments}
    named = storage_jobs.run_sql(spark, "SELECT COUNT(*) FROM {transactions} WHERE amount >= :low AND channel = :ch",
                                 args={"low": 1000, "ch": "Mobile"}, tables=tables).first()[0]
    positional = storage_jobs.run_sql(spark, "SELECT COUNT(*) FROM {transactions} WHERE amount >= ? AND channel = ?",
                                      args=[1000, "Mobile"], tables=tables).first()[0]
    expected = payments.filter((F.col("amount") >= 1000) & (F.col("channel") == "Mobile")).count()
    assert named == positional == expected


def test_raw_extracts_read_from_csv_clean_the_same(spark):
    from ledgerlens.operators import cleaning
    from ledgerlens.sources import SourceTables, read_raw_holders, read_raw_payments

    src = SourceTables(spark, SMALL)
    folder = tempfile.mkdtemp(prefix="ledgerlens-raw-csv-")
    # Empty strings become nulls in CSV; both mean "missing" to the cleaner.
    for name, df in (("holders", src.raw_holders()), ("payments", src.raw_payments())):
        (df.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(f"{folder}/{name}"))
    raw_h = read_raw_holders(spark, f"{folder}/holders", fmt="csv")
    raw_p = read_raw_payments(spark, f"{folder}/payments", fmt="csv")
    assert raw_p.count() == src.raw_payments().count()
    holders = cleaning.clean_holders(raw_h)
    from_csv = cleaning.clean_payments(raw_p, holders)
    _, from_parquet = clean_tables(spark, SMALL)
    assert rows_of(holders) == rows_of(clean_tables(spark, SMALL)[0])
    assert rows_of(from_csv) == rows_of(from_parquet)


def test_results_do_not_depend_on_the_session_time_zone(spark, fresh_store):
    from ledgerlens.plans import reports, saved_views

    jobs = (reports.monthly_trend, reports.late_arrival_report, saved_views.view_kpis, storage_jobs.parameterised_sql)
    before = [rows_of(job(spark, SMALL)) for job in jobs]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [rows_of(job(spark, SMALL)) for job in jobs]
        _, scoped = FilterSpec(start_date=dt.date(2025, 3, 1), end_date=dt.date(2025, 3, 31)).apply(
            *clean_tables(spark, SMALL))
        in_march = scoped.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert before == after
    _, payments = clean_tables(spark, SMALL)
    assert in_march == payments.filter(F.date_format("transaction_date", "yyyy-MM") == "2025-03").count()


_CITIES = ("Tamsa", "Varunpur", "Élanpur", "Nowhere")
_BRANCHES = ("Riverside Branch", "Digital / Central Processing", "Mill Lane Branch")
_TYPES = ("UPI", "CARD", "ATM", "Card")
_STATUSES = ("Success", "Failed", "Pending", "success")
_CHANNELS = ("Mobile", "Atm", "ATM", "Branch")


def _maybe_list(values):
    from hypothesis import strategies as st

    return st.one_of(st.none(), st.lists(st.sampled_from(values), max_size=3).map(tuple))


def _specs():
    from hypothesis import strategies as st

    day = st.dates(min_value=dt.date(2024, 12, 1), max_value=dt.date(2026, 10, 31))
    return st.builds(FilterSpec, start_date=st.one_of(st.none(), day), end_date=st.one_of(st.none(), day),
                     cities=_maybe_list(_CITIES), branches=_maybe_list(_BRANCHES), txn_types=_maybe_list(_TYPES),
                     statuses=_maybe_list(_STATUSES), channels=_maybe_list(_CHANNELS))


def test_random_filter_sets_match_a_brute_force_filter(spark):
    from hypothesis import given, settings

    holders, payments = clean_tables(spark, SMALL)
    paid = payments.join(holders.select("customer_id", "city"), "customer_id").toPandas()

    def brute(spec):
        keep = paid.transaction_id.notna()
        day = paid.transaction_date.dt.date
        if spec.start_date:
            keep &= day >= spec.start_date
        if spec.end_date:
            keep &= day <= spec.end_date
        for values, column in ((spec.cities, "city"), (spec.branches, "branch"), (spec.txn_types, "transaction_type"),
                               (spec.statuses, "transaction_status"), (spec.channels, "channel")):
            if values:
                keep &= paid[column].isin(values)
        return set(paid.transaction_id[keep])

    @settings(max_examples=15, deadline=None)
    @given(_specs())
    def check(spec):
        _, scoped = spec.apply(holders, payments)
        got = {r.transaction_id for r in scoped.select("transaction_id").collect()}
        assert got == brute(spec)
        narrower = FilterSpec(**{**spec.__dict__, "channels": ("Mobile",)})
        assert narrower.apply(holders, scoped)[1].count() <= len(got)

    check()
