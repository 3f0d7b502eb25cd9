"""Structured Streaming jobs over arriving payment extract lines.

Both jobs run ``foreachBatch`` handlers whose output is keyed by the micro-batch
id and written through :class:`~ledgerlens.sources.TableStore`:

* Spark's checkpoint records which input files each micro-batch consumed, so a
  restarted query replays exactly the unfinished batch;
* the handler writes each output as a part keyed by the batch id and skips parts
  that are already committed, so a replayed batch never adds rows twice;
* the set of transaction ids seen so far is itself a batch-keyed table; a batch
  reads only the ids of *earlier* batches, so a replay recomputes the same result.

Within a micro-batch the first arrival of an id is the row with the smallest
(received_at, extract_file, line_no); any later arrival, in the same or a later
batch, is ignored even if the first one was rejected by a cleaning rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import cleaning, trends
from ..sources import TableStore

SEEN_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType())])
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("failed_count", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_received_at", T.TimestampNTZType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("failure_rate_pct", T.DoubleType()),
])


def payment_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payment lines arriving as Parquet files in ``landing_dir`` (a folder, or a pattern)."""
    reader = spark.readStream.schema(schemas.RAW_PAYMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_key(batch_id: int) -> str:
    return f"{batch_id:012d}"


def new_first_arrivals(batch: DataFrame, st: TableStore, seen_table: str, key: str) -> DataFrame:
    """Staged first arrivals of ids never seen in an earlier batch."""
    first = cleaning.stage_payments(batch, copy_order=cleaning.ARRIVAL_ORDER)
    seen = st.read_parts(seen_table, SEEN_SCHEMA, before=key)
    return first.join(seen, "transaction_id", "left_anti")


def _kept(first: DataFrame, holders: DataFrame) -> DataFrame:
    return first.filter(F.col(cleaning.REASON).isNull()).join(cleaning.holder_keys(holders), "customer_id", "left_semi")


class StreamingPaymentCleaning:
    """Keeps a clean transactions table current as extract lines arrive."""

    def __init__(self, st: TableStore, namespace: str):
        self.store = st
        self.rows_table = f"{namespace}/transactions"
        self.seen_table = f"{namespace}/seen_ids"
        self.checkpoint = f"{st.root}/{namespace}/_checkpoint"

    def start(self, stream: DataFrame, holders: DataFrame) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            key = batch_key(batch_id)
            first = new_first_arrivals(batch, self.store, self.seen_table, key).persist()
            self.store.append(self.rows_table, _kept(first, holders).select(*schemas.PAYMENT_COLUMNS), key)
            self.store.append(self.seen_table, first.select("transaction_id"), key)
            first.unpersist()

        return (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame:
        return self.store.read_parts(self.rows_table, schemas.CLEAN_PAYMENTS)


def counted_within_delay(kept: DataFrame, allowed_hours: int) -> DataFrame:
    """Rows received at most ``allowed_hours`` after the end of their event day."""
    day_end = F.date_add(F.to_date("transaction_date"), 1).cast("timestamp_ntz")
    return kept.filter(F.col("received_at") <= day_end + F.make_dt_interval(hours=F.lit(allowed_hours)))


class StreamingFailureAlerts:
    """Day-and-channel failure alerts over arriving payments.

    Rows count only when received within ``allowed_hours`` of the end of their
    event day. Stream time is the largest received_at seen; once it passes a day's
    end plus the allowed delay, that day can no longer change and its alerts are
    emitted (appended) exactly once.
    """

    def __init__(self, st: TableStore, namespace: str, threshold_pct: float = 8.0, allowed_hours: int = 48):
        self.store = st
        self.threshold = threshold_pct
        self.allowed_hours = allowed_hours
        self.seen_table = f"{namespace}/seen_ids"
        self.counts_table = f"{namespace}/day_channel_counts"
        self.progress_table = f"{namespace}/progress"
        self.alerts_table = f"{namespace}/alerts"
        self.checkpoint = f"{st.root}/{namespace}/_checkpoint"

    def _stream_time(self, before: str | None = None):
        row = self.store.read_parts(self.progress_table, PROGRESS_SCHEMA, before=before).agg(
            F.max("max_received_at")
        ).first()
        return row[0] if row else None

    def _totals(self, before: str | None = None) -> DataFrame:
        parts = self.store.read_parts(self.counts_table, COUNTS_SCHEMA, before=before)
        return parts.groupBy("day", "channel").agg(
            F.sum("total_transactions").alias("total_transactions"), F.sum("failed_count").alias("failed_count")
        )

    def start(self, stream: DataFrame, holders: DataFrame) -> StreamingQuery:
        def handle(batch: DataFrame, batch_id: int) -> None:
            key = batch_key(batch_id)
            nxt = batch_key(batch_id + 1)
            first = new_first_arrivals(batch, self.store, self.seen_table, key).persist()
            counts = trends.daily_channel_counts(counted_within_delay(_kept(first, holders), self.allowed_hours))
            self.store.append(self.counts_table, counts, key)
            self.store.append(self.seen_table, first.select("transaction_id"), key)
            self.store.append(self.progress_table, batch.agg(F.max("received_at").alias("max_received_at")), key)
            first.unpersist()
            before, after = self._stream_time(before=key), self._stream_time(before=nxt)
            if after is None:
                return
            close = F.date_add(F.col("day"), 1).cast("timestamp_ntz") + F.make_dt_interval(
                hours=F.lit(self.allowed_hours)
            )
            closing = close < ntz_literal(after)
            if before is not None:
                closing = closing & (close >= ntz_literal(before))
            closed = self._totals(before=nxt).filter(closing)
            self.store.append(self.alerts_table, trends.failure_alerts(closed, self.threshold), key)

        return (
            stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def emitted_alerts(self) -> DataFrame:
        """Alerts of the days already closed, as emitted batch by batch."""
        return self.store.read_parts(self.alerts_table, ALERT_SCHEMA)

    def final_alerts(self) -> DataFrame:
        """Alerts over everything counted so far, including days still open."""
        return trends.failure_alerts(self._totals(), self.threshold).orderBy("day", "channel")
