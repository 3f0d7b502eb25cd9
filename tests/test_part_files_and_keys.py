"""Tables that arrive as several part files, dense keys, and long amounts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.functions.money import parse_amount
from ledgerlens.operators.ordering import with_global_position
from ledgerlens.plans import cleaning_jobs, storage_jobs, streaming_jobs
from table_checks import MEDIUM, SMALL, rows_of


def test_streams_equal_batch_on_a_table_of_part_files(spark, fresh_store):
    folder = tempfile.mkdtemp(prefix="ledgerlens-parts-")
    spark.read.parquet(f"{SMALL}/payments.parquet").repartition(3).write.parquet(f"{folder}/payments.parquet")
    os.symlink(f"{SMALL}/account_holders.parquet", f"{folder}/account_holders.parquet")
    streamed = rows_of(streaming_jobs.streaming_payment_cleaning(spark, folder))
    assert len(streamed) == cleaning_jobs.clean_payments(spark, folder).count() > 0
    alerts = rows_of(streaming_jobs.streaming_channel_failure_alerts(spark, folder))
    assert alerts == rows_of(streaming_jobs.streaming_channel_failure_alerts(spark, SMALL))


def test_positions_are_dense_ranks_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = spark.read.parquet(f"{MEDIUM}/account_holders.parquet").select("customer_id").distinct()
        got = with_global_position(ids, [F.asc("customer_id")]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r.position for r in sorted(got)] == list(range(1, len(got) + 1))


def test_every_view_is_exported(spark, fresh_store):
    storage_jobs.export_filtered_payments(spark, SMALL)
    (export,) = os.listdir(f"{fresh_store}/exports")
    views = [v for v in os.listdir(f"{fresh_store}/exports/{export}") if v.startswith("view_id=")]
    assert len(views) == spark.read.parquet(f"{SMALL}/saved_views.parquet").count()


def test_amounts_may_have_any_number_of_digits(spark):
    assert spark.range(1).select(parse_amount(F.lit("00000000000000000500.00"))).first()[0] == 500.0
