"""Cleaning jobs and raw-data quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import cleaning, quality
from .common import clean_tables, sources, store

log = logging.getLogger(__name__)

HOLDERS_TABLE = "customers"
PAYMENTS_TABLE = "transactions"


def clean_account_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the holder extract, store it as the current customers table, return it.

    The run-log counts (rows read, first copies, rows kept) are observed while the
    table is written, so reporting them costs no extra pass over the data.
    """
    read, staged_seen = Observation("holders_read"), Observation("holders_staged")
    raw = sources(spark, source_dir).raw_holders().observe(read, F.count(F.lit(1)).alias("rows"))
    staged = cleaning.stage_holders(raw).observe(
        staged_seen,
        F.count(F.lit(1)).alias("firsts"),
        F.count_if(F.col(cleaning.REASON).isNull()).alias("kept"),
    )
    st = store(spark)
    path = st.replace(HOLDERS_TABLE, staged.filter(F.col(cleaning.REASON).isNull()).select(*schemas.HOLDER_COLUMNS))
    counts = staged_seen.get
    log.info("clean holders: kept %s rows, removed %s duplicates", counts["kept"],
             read.get["rows"] - counts["firsts"])
    return st.read_path(path, schemas.CLEAN_HOLDERS)


def write_clean_payments(spark: SparkSession, payments: DataFrame) -> str:
    """Write clean payments partitioned by month ('yyyy-MM' of the payment time).

    The rows of a month are brought together first, in tasks of about the same size however
    large the table is, so a month gets few files and no task sorts much. Rows are sorted by
    payment time within each task, so the Parquet row-group statistics let date filters skip
    row groups inside a month as well. Returns the new version's folder; the caller publishes it.
    """
    return store(spark).write(
        PAYMENTS_TABLE,
        payments.withColumn("month", F.date_format("transaction_date", "yyyy-MM")).hint("rebalance", F.col("month")).sortWithinPartitions(
            "month", "transaction_date"
        ),
        partition_by=["month"],
    )


def read_clean_payments(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The stored clean payments: the current version, or the version folder ``path``."""
    st = store(spark)
    stored = st.read_path(path) if path else st.read(PAYMENTS_TABLE)
    return stored.select(*schemas.PAYMENT_COLUMNS)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the payment extract, store it partitioned by month, return the stored table."""
    _, payments = clean_tables(spark, source_dir)
    path = write_clean_payments(spark, payments)
    store(spark).publish(PAYMENTS_TABLE, path)
    return read_clean_payments(spark, path)


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return cleaning.cleaning_summary(src.raw_holders(), src.raw_payments())


def rejected_payment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of raw payment rows: stored with their raw values, returned as keys + reason."""
    src = sources(spark, source_dir)
    holders, _ = clean_tables(spark, source_dir)
    raw = src.raw_payments()
    return store_quarantine(spark, "quarantine_payments",cleaning.rejected_payments(raw, holders), raw, "transaction_id")


def store_quarantine(spark: SparkSession, table: str, reasons: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    """Store rejected rows with their raw values; return (key, extract_file, line_no,
    reason) read back from the stored quarantine, so the rules run once."""
    lines = [key, "extract_file", "line_no"]
    # Copies share their raw values, so one raw row per delivered line is enough. Only rejected lines are
    # searched for copies: they are few, and all raw values would otherwise be sorted and moved once more.
    counted = reasons.groupBy(*lines, cleaning.REASON).agg(F.count(F.lit(1)).alias("_times"))
    found = counted.join(raw, lines).dropDuplicates([*lines, cleaning.REASON])
    quarantined = found.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_time", "_times")
    st = store(spark)
    return st.read_path(st.replace(table, quarantined)).select(*lines, cleaning.REASON)


def rejected_holder_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of raw holder rows: stored with their raw values, returned as keys + reason."""
    raw = sources(spark, source_dir).raw_holders()
    return store_quarantine(spark, "quarantine_holders",cleaning.rejected_holders(raw), raw, "customer_id")


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    holders, _ = clean_tables(spark, source_dir)
    return cleaning.orphan_payments(src.raw_payments(), holders, src.raw_holders())


def duplicate_payment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_payment_report(sources(spark, source_dir).raw_payments())


def duplicate_holder_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_holder_report(sources(spark, source_dir).raw_holders())


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return quality.raw_column_profile(src.raw_holders(), src.raw_payments())


def date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.date_format_audit(sources(spark, source_dir).raw_payments())


def category_standardisation_map(spark: SparkSession, source_dir: str) -> DataFrame:
    src = sources(spark, source_dir)
    return quality.category_standardisation_map(src.raw_holders(), src.raw_payments())


def pending_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.pending_settlements(sources(spark, source_dir).raw_payments())


def holder_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.holder_updates(sources(spark, source_dir).raw_holders())
