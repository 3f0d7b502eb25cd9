"""Streaming jobs run to completion over the payment extract of a landing folder.

The raw payment table is read as a file stream; each run resumes from its
checkpoint, so running again without new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import cleaning
from ..sources.extracts import PAYMENTS_TABLE, UPDATES_TABLE
from ..streaming.daily_summary import LiveDailySummary
from ..streaming.payments import StreamingFailureAlerts, StreamingPaymentCleaning, payment_stream
from ..streaming.settlements import OverdueSettlements
from .common import sources, store
from .incremental import source_namespace


def _stored_holders(spark: SparkSession, source_dir: str, namespace: str) -> DataFrame:
    st = store(spark)
    path = st.replace(f"{namespace}/holders", cleaning.clean_holders(sources(spark, source_dir).raw_holders()))
    return st.read_path(path, schemas.CLEAN_HOLDERS)


def _stream(spark: SparkSession, source_dir: str, table: str = PAYMENTS_TABLE) -> DataFrame:
    # A pattern matches the table both as one file and as a folder of part files.
    return payment_stream(spark, f"{source_dir}/{table}.parque[t]")


def streaming_payment_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    namespace = source_namespace("stream-clean", source_dir)
    job = StreamingPaymentCleaning(store(spark), namespace)
    query = job.start(_stream(spark, source_dir), _stored_holders(spark, source_dir, namespace))
    query.awaitTermination()
    return job.table()


def streaming_channel_failure_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    namespace = source_namespace("stream-alerts", source_dir)
    job = StreamingFailureAlerts(store(spark), namespace)
    query = job.start(_stream(spark, source_dir), _stored_holders(spark, source_dir, namespace))
    query.awaitTermination()
    return job.final_alerts()


def streaming_overdue_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending payments that did not settle within three days, each raised once."""
    namespace = source_namespace("stream-overdue", source_dir)
    job = OverdueSettlements(store(spark), namespace)
    job.run(_stream(spark, source_dir), _stream(spark, source_dir, UPDATES_TABLE), _stored_holders(spark, source_dir, namespace))
    return job.alerts()


def live_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily summary after every payment and correction that has landed."""
    namespace = source_namespace("stream-summary", source_dir)
    job = LiveDailySummary(store(spark), namespace)
    streams = _stream(spark, source_dir), _stream(spark, source_dir, UPDATES_TABLE)
    job.start(*streams, _stored_holders(spark, source_dir, namespace)).awaitTermination()
    return job.table()
