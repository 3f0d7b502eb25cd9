"""Later lines of payments: settled states, corrections, and what follows a failed payment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from table_checks import SMALL, duck, duck_rows, rows_of
from ledgerlens import schemas
from ledgerlens.operators.cleaning_sql import CLEAN_TABLES_SQL
from ledgerlens.operators.ordering import exact_quantiles, with_following
from ledgerlens.plans.common import clean_tables, sources, store
from ledgerlens.streaming.daily_summary import DAILY_SUMMARY_DUCKDB, DECISIVE, LiveDailySummary, decisive_lines, summed_movements
from ledgerlens.streaming.payments import payment_stream


def test_next_rows_of_one_large_holder(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 9, "hot").otherwise(F.col("id").cast("string")).alias("k"), (F.col("id") * 7919 % 20_011).alias("t"))
    got = with_following(rows, "k", ["t"], "next", partitions=16).select("k", "t", "next.t").collect()
    hot = sorted(t for k, t, _ in got if k == "hot")
    after = dict(zip(hot, [*hot[1:], None]))
    assert len(got) == 20_000 and all(n == (after[t] if k == "hot" else None) for k, t, n in got)


def test_exact_quantiles(spark):
    rows = [(g, float(v)) for g, n in ((None, 1), ("a", 10), ("b", 101)) for v in range(1, n + 1)] + [("a", None), ("c", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"half": 50, "most": 90})
    assert {tuple(r) for r in got.collect()} == {(None, 1.0, 1.0), ("a", 5.0, 9.0), ("b", 51.0, 91.0)}


class StopsAfterAppending(LiveDailySummary):
    """Fails after a batch's movements are stored, before the summary and the stream's progress are."""

    def _summary(self, before=None):
        raise RuntimeError("stopped for the test")


def test_live_summary_for_any_batches_order_and_after_a_stop(spark, fresh_store):
    """The halves of both tables land newest first; one run stops in the middle of a batch."""
    src = sources(spark, SMALL)
    holders, _ = clean_tables(spark, SMALL, materialize=True)
    newer = F.col("received_at") >= F.lit("2026-01-01").cast("timestamp_ntz")
    raw = {"payments": src.raw_payments(), "updates": src.raw_updates()}

    def land(name, part, rows):
        rows.coalesce(1).write.parquet(f"{fresh_store}/landing/{name}/{part}")

    def run(job):
        streams = [payment_stream(spark, f"{fresh_store}/landing/{name}/*", max_files_per_trigger=1) for name in raw]
        job.start(*streams, holders).awaitTermination()

    for name, rows in raw.items():
        land(name, "a", rows.filter(newer))
    run(LiveDailySummary(store(spark), "halves"))
    for name, rows in raw.items():
        land(name, "b", rows.filter(~newer))
        land(name, "c", rows.filter(newer))  # lines that were there already
    with pytest.raises(StreamingQueryException):
        run(StopsAfterAppending(store(spark), "halves"))
    job = LiveDailySummary(store(spark), "halves")
    run(job)
    run(job)
    assert rows_of(job.table()) == duck_rows(duck(SMALL), CLEAN_TABLES_SQL + DAILY_SUMMARY_DUCKDB)


def test_live_summary_follows_payments_without_python(spark, capsys):
    new = spark.createDataFrame([], DECISIVE)
    summed_movements(new, new).explain()
    decisive_lines(spark.createDataFrame([], schemas.RAW_PAYMENTS).withColumn("later", F.lit(0)),
                   spark.createDataFrame([], schemas.CLEAN_HOLDERS)).explain()
    assert "Python" not in capsys.readouterr().out


def test_live_summary_before_any_payment(spark, fresh_store):
    assert LiveDailySummary(store(spark), "nothing").table().collect() == []
