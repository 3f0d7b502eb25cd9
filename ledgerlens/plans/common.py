"""Shared first steps of every job: read the landing folder and clean both extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators import cleaning, views
from ..session import store_dir
from ..sources import SourceTables, TableStore
from ..sources.extracts import STORED


def sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def clean_tables(spark: SparkSession, source_dir: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean holders H, clean payments P) computed from the raw extracts, or the stored
    tables when the session's source format is ``stored``.

    Lazy by default. ``materialize=True`` is for jobs whose plan reads H and P in
    many branches: both are written once as Parquet to the shared folder, so cleaning
    runs once, and each branch reads only the columns and rows it needs.
    """
    src = sources(spark, source_dir)
    if src.fmt == STORED:
        return stored_clean_tables(spark)
    st = store(spark)
    holders = cleaning.clean_holders(src.raw_holders())
    if materialize:
        holders = st.read_path(st.write("intermediate/customers", holders), schemas.CLEAN_HOLDERS)
    payments = cleaning.clean_payments(src.raw_payments(), holders)
    if materialize:
        payments = st.read_path(st.write("intermediate/transactions", payments), schemas.CLEAN_PAYMENTS)
    return holders, payments


def clean_tables_with_city(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """:func:`clean_tables`, both written once, with each holder's ``city`` in the payments.

    For jobs that select payments by city in several branches: none of them joins the holders again.
    """
    src, st = sources(spark, source_dir), store(spark)
    if src.fmt == STORED:
        holders, payments = stored_clean_tables(spark)
        paid = views.with_city(holders, payments)
    else:
        holders = st.read_path(st.write("intermediate/customers", cleaning.clean_holders(src.raw_holders())), schemas.CLEAN_HOLDERS)
        paid = cleaning.clean_payments_with_city(src.raw_payments(), holders)
    return holders, st.read_path(st.write("intermediate/transactions_with_city", paid), paid.schema)


def store(spark: SparkSession) -> TableStore:
    """The table store under the session's shared folder."""
    return TableStore(spark, store_dir(spark))


def stored_clean_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """(H, P) as last stored by a refresh or load job, read with their declared schemas.

    On a large cluster the nightly refresh cleans once; reports then run on these
    stored, month-partitioned tables instead of re-cleaning the raw extracts.
    """
    st = store(spark)
    holders = st.read("customers", schemas.CLEAN_HOLDERS)
    payments = st.read("transactions").select(*schemas.PAYMENT_COLUMNS)
    return holders, payments
