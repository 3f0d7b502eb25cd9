"""Table store, incremental loading and streaming cleaning: restarts give the batch result."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import SMALL, rows_of
from ledgerlens import schemas
from ledgerlens.operators import cleaning
from ledgerlens.operators.joins import join_holders
from ledgerlens.plans import reports, storage_jobs
from ledgerlens.plans.cleaning_jobs import write_clean_payments
from ledgerlens.plans.common import clean_tables, store
from ledgerlens.sources import SourceTables, TableStore
from ledgerlens.sources.extracts import SOURCE_FORMAT_KEY
from ledgerlens.streaming.payments import StreamingFailureAlerts, StreamingPaymentCleaning, payment_stream
from ledgerlens.operators import trends


def test_store_replaces_and_appends_once(spark, fresh_store):
    st = TableStore(spark, fresh_store)
    st.replace("t", spark.range(3))
    st.replace("t", spark.range(5))
    assert st.read("t").count() == 5
    assert st.append("p", spark.range(2), "b1") is True
    assert st.append("p", spark.range(2), "b1") is False
    st.append("p", spark.range(4), "b2")
    assert st.read_parts("p", "id bigint").count() == 6
    assert st.read_parts("p", "id bigint", before="b2").count() == 2


def test_load_twice_replaces(spark, fresh_store):
    first = storage_jobs.load_and_validate(spark, SMALL).first()
    second = storage_jobs.load_and_validate(spark, SMALL).first()
    assert first == second and first.status == "PASSED"
    assert first.transaction_count == first.distinct_transactions


def test_cascade_removes_closed_holders_everywhere(spark, fresh_store):
    removed = storage_jobs.cascade_close_accounts(spark, SMALL)
    closed = SourceTables(spark, SMALL).closures().select("customer_id").distinct()
    holders = store(spark).read("customers")
    assert holders.join(closed, "customer_id", "left_semi").count() == 0
    assert storage_jobs.read_clean_payments(spark).join(closed, "customer_id", "left_semi").count() == 0
    h, p = clean_tables(spark, SMALL)
    assert h.count() - holders.count() == removed.count()
    assert p.count() - storage_jobs.read_clean_payments(spark).count() == removed.agg(F.sum("payments_removed")).first()[0]


def _land(spark, raw, folder, files):
    """Copy the raw rows of the given extract files into the landing folder as one new file."""
    raw.filter(F.col("extract_file").isin(files)).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_cleaning_equals_batch_cleaning_across_restarts(spark, fresh_store):
    src = SourceTables(spark, SMALL)
    raw = src.raw_payments()
    holders = cleaning.clean_holders(src.raw_holders())
    files = [r[0] for r in raw.select("extract_file").distinct().orderBy("extract_file").collect()]
    landing = tempfile.mkdtemp(prefix="ledgerlens-landing-")
    st = TableStore(spark, fresh_store)
    third = len(files) // 3 + 1
    chunks = [files[i:i + third] for i in range(0, len(files), third)]
    for chunk in chunks:
        _land(spark, raw, landing, chunk)
        job = StreamingPaymentCleaning(st, "stream")
        job.start(payment_stream(spark, landing, max_files_per_trigger=1), holders).awaitTermination()
    expected = cleaning.clean_payments(raw, holders)
    assert rows_of(job.table()) == rows_of(expected)


def test_streaming_alerts_count_each_row_once(spark, fresh_store):
    src = SourceTables(spark, SMALL)
    raw = src.raw_payments()
    holders = cleaning.clean_holders(src.raw_holders())
    landing = tempfile.mkdtemp(prefix="ledgerlens-landing-")
    st = TableStore(spark, fresh_store)
    days = [r[0] for r in raw.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    half = days[len(days) // 2]
    for part in (F.to_date("received_at") < half, F.to_date("received_at") >= half):
        raw.filter(part).coalesce(1).write.mode("append").parquet(landing)
        job = StreamingFailureAlerts(st, "alerts")
        job.start(payment_stream(spark, landing, max_files_per_trigger=1), holders).awaitTermination()
    staged = cleaning.stage_payments(raw, copy_order=cleaning.ARRIVAL_ORDER).filter(F.col("reason").isNull())
    kept = staged.join(holders.select("customer_id"), "customer_id", "left_semi")
    late = F.col("received_at") <= F.date_add(F.to_date("transaction_date"), 1).cast("timestamp_ntz") + F.expr(
        "INTERVAL 48 HOURS")
    expected = trends.failure_alerts(trends.daily_channel_counts(kept.filter(late)))
    assert rows_of(job.final_alerts()) == rows_of(expected)
    emitted = rows_of(job.emitted_alerts())
    assert set(emitted) <= set(rows_of(expected))
    assert len(emitted) == len(set(emitted))


def test_partitioned_store_reads_back_exactly(spark, fresh_store):
    inventory = storage_jobs.partitioned_payment_store(spark, SMALL)
    payments = clean_tables(spark, SMALL)[1]
    assert inventory.agg(F.sum("row_count")).first()[0] == payments.count()
    path = store(spark).current_path("payments_by_month")
    back = storage_jobs.read_payment_store(spark, path).select(*schemas.PAYMENT_COLUMNS)
    assert rows_of(back) == rows_of(payments)
    bounded = storage_jobs.read_payment_store(spark, path, "2025-03-01", "2025-03-31")
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert bounded.count() == payments.filter(
        F.to_date("transaction_date").between(dt.date(2025, 3, 1), dt.date(2025, 3, 31))).count()


def test_star_schema_keys_are_dense(spark, fresh_store):
    fact = storage_jobs.payment_star_fact(spark, SMALL)
    holders, payments = clean_tables(spark, SMALL)
    assert fact.count() == payments.count()
    dim = store(spark).read("dim_holder")
    keys = sorted(r.customer_key for r in dim.collect())
    assert keys == list(range(1, holders.count() + 1))
    by_id = sorted(r.customer_id for r in holders.collect())
    assert [r.customer_id for r in dim.orderBy("customer_key").collect()] == by_id


def test_reports_run_on_the_stored_tables(spark, fresh_store):
    from ledgerlens.operators import dashboard
    from ledgerlens.plans.common import stored_clean_tables

    storage_jobs.load_and_validate(spark, SMALL)
    stored = dashboard.kpi_summary(*stored_clean_tables(spark))
    assert rows_of(stored) == rows_of(dashboard.kpi_summary(*clean_tables(spark, SMALL)))


def test_failed_check_leaves_the_previous_tables_current(spark, fresh_store, monkeypatch):
    storage_jobs.load_and_validate(spark, SMALL)
    before = [store(spark).current_path(t) for t in ("customers", "transactions")]
    monkeypatch.setattr(cleaning, "join_holders", lambda payments, holders, how: payments)
    with pytest.raises(RuntimeError, match="integrity check failed"):
        storage_jobs.load_and_validate(spark, SMALL)
    assert [store(spark).current_path(t) for t in ("customers", "transactions")] == before


def test_loads_become_current_together_or_not_at_all(spark, fresh_store, monkeypatch):
    holders, payments = clean_tables(spark, SMALL, materialize=True)
    half = holders.filter(F.crc32("customer_id") % 2 == 0)
    theirs = payments.join(half, "customer_id", "left_semi").select(*schemas.PAYMENT_COLUMNS)

    def figures(h, p):
        return h.count(), p.count(), p.agg(F.sum("amount")).first()[0]

    for _ in range(2):
        got = [tuple(r) for r in storage_jobs.publish_loads(spark, [
            (holders.limit(0), payments), (holders, payments), (holders.limit(0), payments), (half, theirs)], "trial/").collect()]
        assert got[1:] == [(2, "PASSED", *figures(holders, payments)), (3, "FAILED", *figures(holders, payments)), (4, "PASSED", *figures(half, theirs))]
        assert got[0][1] == "FAILED" and (_ or got[0][2:] == (0, 0, 0))
    assert store(spark).current_path("customers") is None
    # A reader that has begun keeps the tables of one release.
    reader = store(spark)
    reader.current_path("trial/customers")
    before = reader.current_path("trial/transactions")
    storage_jobs.publish_loads(spark, [(holders, payments)], "trial/")
    assert reader.current_path("trial/transactions") == before != store(spark).current_path("trial/transactions")


def test_refresh_keeps_raw_values_in_the_quarantine(spark, fresh_store):
    storage_jobs.nightly_refresh(spark, SMALL)
    assert {"amount", "transaction_date", "reason"} <= set(store(spark).read("quarantine_payments").columns)
    assert {"age", "customer_since", "reason"} <= set(store(spark).read("quarantine_holders").columns)


def test_reports_agree_on_parquet_csv_and_stored_tables(spark, fresh_store, tmp_path):
    expected = rows_of(reports.kpi_summary(spark, SMALL))
    src = SourceTables(spark, SMALL)
    for name, raw in (("account_holders", src.raw_holders()), ("payments", src.raw_payments())):
        raw.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{tmp_path}/{name}.csv")
    storage_jobs.load_and_validate(spark, SMALL)
    try:
        for source in ("csv", "stored"):
            spark.conf.set(SOURCE_FORMAT_KEY, source)
            assert rows_of(reports.kpi_summary(spark, str(tmp_path))) == expected
    finally:
        spark.conf.unset(SOURCE_FORMAT_KEY)


def test_a_holder_with_most_payments_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB"}
    before = {key: spark.conf.get(key) for key in settings}
    payments = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 10 > 0, "C0").otherwise(F.concat(F.lit("C"), F.col("id") % 1000)).alias("customer_id"), "id")
    holders = payments.select("customer_id").distinct()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        counts = join_holders(payments, holders, "left_semi").groupBy("customer_id").count()
        assert counts.orderBy(F.desc("count")).first()["count"] == 180_200
        counts.collect()
        assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_months_get_few_files_from_many_tasks(spark, fresh_store):
    # Made up for the test: payments of two months, spread over 16 tasks.
    month = F.when(F.col("id") % 2 == 0, "2026-01-05").otherwise("2026-02-05").cast("timestamp_ntz")
    payments = spark.range(0, 1600, 1, 16).select(F.col("id").cast("string").alias("transaction_id"), month.alias("transaction_date"))
    stored = spark.read.parquet(write_clean_payments(spark, payments))
    assert stored.count() == 1600 and len(stored.inputFiles()) <= 4
