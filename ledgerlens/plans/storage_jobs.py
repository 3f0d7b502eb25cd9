"""Jobs that store tables: load and validate, closures, the nightly refresh, the
partitioned store, the star schema, summary tables, CSV export and ad-hoc SQL.

All writes go through :class:`~ledgerlens.sources.TableStore` below the session's
shared folder: a replaced table becomes current only after its files are complete,
and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import checks, cleaning, dashboard, segments, trends, views
from ..operators.joins import materialise
from ..operators.ordering import with_global_position
from ..sources.extracts import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, SECONDS_FORMAT
from ..sources.store import new_token
from .cleaning_jobs import HOLDERS_TABLE, PAYMENTS_TABLE, read_clean_payments, store_quarantine, write_clean_payments
from .common import clean_tables, clean_tables_with_city, sources, store


def publish_if_passed(spark: SparkSession, holders_path: str, payments_path: str, namespace: str = "") -> DataFrame:
    """Make two written clean tables current, both at once, if they pass the integrity checks.

    Returns the verdict. After a failed check the previous tables stay in force. ``namespace``
    is a prefix of the table names, for loads that must not reach the reports.
    """
    holders, payments = store(spark).read_path(holders_path, schemas.CLEAN_HOLDERS), read_clean_payments(spark, payments_path)
    verdict = materialise(checks.integrity_verdict(holders, payments))
    if verdict.first()["status"] == checks.PASSED:
        store(spark).publish_together({namespace + HOLDERS_TABLE: holders_path, namespace + PAYMENTS_TABLE: payments_path})
    return verdict


def publish_checked(spark: SparkSession, holders_path: str, payments_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`publish_if_passed`, but a failed check raises; returns holders, payments and the verdict."""
    verdict = checks.require_passed(publish_if_passed(spark, holders_path, payments_path))
    return store(spark).read_path(holders_path, schemas.CLEAN_HOLDERS), read_clean_payments(spark, payments_path), verdict


def publish_loads(spark: SparkSession, loads: Iterable[tuple[DataFrame, DataFrame]], namespace: str = "") -> DataFrame:
    """Load pairs of clean tables one after the other; report what readers see after each.

    A load that fails its checks changes nothing for them, and the next one still runs. One row
    per load: its own verdict, and the rows and total value of the tables then current.
    """
    seen = []
    for number, (holders, payments) in enumerate(loads, 1):
        paths = store(spark).write(namespace + HOLDERS_TABLE, holders), write_clean_payments(spark, payments)
        status = publish_if_passed(spark, *paths, namespace).first()["status"]
        current = store(spark)
        customers, transactions, value = 0, 0, 0
        if current.current_path(namespace + HOLDERS_TABLE):
            customers = current.read(namespace + HOLDERS_TABLE).count()
            transactions, value = current.read(namespace + PAYMENTS_TABLE).agg(F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0))).first()
        seen.append((number, status, customers, transactions, Decimal(value)))
    return spark.createDataFrame(seen, "load int, status string, live_customers bigint, live_transactions bigint, live_value decimal(18,2)")


def load_clean_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean both extracts into the store; return the stored tables and their verdict.

    Holders are written first and the payments' holder check runs against the written
    holders, so holder cleaning runs once and the check joins a table of known size.
    """
    src = sources(spark, source_dir)
    st = store(spark)
    holders_path = st.write(HOLDERS_TABLE, cleaning.clean_holders(src.raw_holders()))
    holders = st.read_path(holders_path, schemas.CLEAN_HOLDERS)
    payments = cleaning.clean_payments(src.raw_payments(), holders)
    return publish_checked(spark, holders_path, write_clean_payments(spark, payments))


def load_and_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both clean tables and return their integrity verdict (fails on FAILED)."""
    return load_clean_tables(spark, source_dir)[2]


def null_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    holders, payments, _ = load_clean_tables(spark, source_dir)
    return checks.null_violations(holders, payments)


def cascade_close_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all closure requests to the clean tables, store the result, report removals."""
    holders, payments = clean_tables(spark, source_dir, materialize=True)
    closures = sources(spark, source_dir).closures()
    kept_holders, kept_payments, removed = checks.cascade_close(holders, payments, closures)
    # No closed holder is left, so the check for payments without a holder covers the cascade.
    publish_checked(spark, store(spark).write(HOLDERS_TABLE, kept_holders), write_clean_payments(spark, kept_payments))
    return removed


def rebuild_report_tables(spark: SparkSession, holders: DataFrame, payments: DataFrame) -> None:
    """Recompute and store every dashboard table from the stored clean tables."""
    st = store(spark)
    seg = st.read_path(st.replace("customer_segments", segments.customer_segments(holders, payments)))
    groups = dashboard.grouped_all(payments)  # the five breakdowns from one scan
    tables = {
        "kpi_summary": dashboard.kpi_summary(holders, payments),
        "monthly_trend": dashboard.shape_monthly_trend(groups["month"]),
        "type_breakdown": dashboard.shape_type_breakdown(groups["transaction_type"]),
        "channel_breakdown": dashboard.shape_channel_breakdown(groups["channel"]),
        "status_breakdown": dashboard.shape_status_breakdown(groups["transaction_status"]),
        "branch_performance": dashboard.shape_branch_performance(groups["branch"]),
        "city_distribution": dashboard.city_distribution(holders),
        "segment_summary": segments.segment_summary(seg),
        "summary_cube": trends.summary_cube(payments),
    }
    for name, table in tables.items():
        st.replace(name, table)


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, apply closures, store and validate, then rebuild every report table.

    Each extract is staged once (first copies with their removal reason) and
    stored as Parquet, of which every later step reads only its columns; the clean tables, the quarantine and the cleaning summary are all
    derived from those two staged tables.
    """
    src = sources(spark, source_dir)
    raw_h, raw_p = src.raw_holders(), src.raw_payments()
    st = store(spark)
    staged_h = st.read_path(st.write("intermediate/staged_customers", cleaning.stage_holders(raw_h)))
    holders = staged_h.filter(F.col(cleaning.REASON).isNull()).select(*schemas.HOLDER_COLUMNS)
    staged_p = st.read_path(st.write("intermediate/staged_transactions", cleaning.stage_payments_with_holders(raw_p, holders)))
    payments = staged_p.filter(F.col(cleaning.REASON).isNull()).select(*schemas.PAYMENT_COLUMNS)
    kept_h, kept_p, _ = checks.cascade_close(holders, payments, src.closures())
    stored_h, stored_p, verdict = publish_checked(
        spark, st.write(HOLDERS_TABLE, kept_h), write_clean_payments(spark, kept_p))
    st.replace("cleaning_summary", cleaning.summary_from_staged(raw_h, staged_h, raw_p, staged_p))
    store_quarantine(spark, "quarantine_holders", cleaning.rejected_rows(raw_h, staged_h, "customer_id"),
                     raw_h, "customer_id")
    store_quarantine(spark, "quarantine_payments", cleaning.rejected_rows(raw_p, staged_p, "transaction_id"),
                     raw_p, "transaction_id")
    rebuild_report_tables(spark, stored_h, stored_p)
    return verdict


# -- partitioned store -----------------------------------------------------------

def payment_partitions(payments: DataFrame) -> DataFrame:
    ts = F.col("transaction_date")
    return payments.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def read_payment_store(spark: SparkSession, path: str, start_day: str | None = None,
                       end_day: str | None = None) -> DataFrame:
    """Read the year/month store; day bounds also prune partitions (year, month literals)."""
    df = spark.read.parquet(path)
    ym = F.col("year") * 100 + F.col("month")
    day = F.to_date("transaction_date")
    if start_day:
        y, m = int(start_day[:4]), int(start_day[5:7])
        df = df.filter((ym >= y * 100 + m) & (day >= F.lit(start_day).cast("date")))
    if end_day:
        y, m = int(end_day[:4]), int(end_day[5:7])
        df = df.filter((ym <= y * 100 + m) & (day <= F.lit(end_day).cast("date")))
    return df


def partitioned_payment_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean payments partitioned by year and month; return the partition inventory."""
    _, payments = clean_tables(spark, source_dir)
    path = store(spark).replace("payments_by_month", payment_partitions(payments), partition_by=["year", "month"])
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").cast(schemas.MONEY).alias("value_total"),
        F.min("transaction_date").alias("first_ts"),
        F.max("transaction_date").alias("last_ts"),
    ).orderBy("year", "month")


# -- star schema -------------------------------------------------------------------

def star_schema(holders: DataFrame, payments: DataFrame):
    """(holder dimension, branch dimension, payment fact) with dense surrogate keys.

    customer_key is the rank of customer_id among all holders, computed with
    distributed global positions; branch_key ranks the distinct branches (a small,
    category-sized set).
    """
    holder_dim = with_global_position(holders, [F.asc("customer_id")], name="customer_key")
    branch_dim = payments.select("branch").distinct().select(
        "branch", F.row_number().over(Window.orderBy("branch")).cast("int").alias("branch_key")
    )
    ts = F.col("transaction_date")
    fact = (
        payments.join(holder_dim.select("customer_id", "customer_key"), "customer_id")
        .join(branch_dim, "branch")
        .select(
            "transaction_id",
            F.col("customer_key").cast("bigint").alias("customer_key"),
            "branch_key",
            (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int").alias("date_key"),
            "transaction_type", "channel", "transaction_status", "amount",
        )
    )
    return holder_dim, branch_dim, fact


def payment_star_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    holder_dim, branch_dim, fact = star_schema(*clean_tables(spark, source_dir, materialize=True))
    st = store(spark)
    st.replace("dim_holder", holder_dim)
    st.replace("dim_branch", branch_dim)
    fact_path = st.replace("fact_payment", fact)
    stored_fact = st.read_path(fact_path)
    st.replace("dim_date", stored_fact.select("date_key").distinct().select(
        "date_key", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day")
    ))
    return stored_fact


def summary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    _, payments = clean_tables(spark, source_dir)
    st = store(spark)
    return st.read_path(st.replace("summary_cube", trends.summary_cube(payments)))


# -- export and ad-hoc SQL -----------------------------------------------------------

EXPORT_SCHEMA = "view_id bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_PAYMENTS.fields
)


def export_view_payments(scoped: DataFrame, folder: str) -> None:
    """One CSV folder per view (view_id=<id>/), header line, second-precision times.

    The rows of a view are brought together first, so that it gets few files; a large view is split.
    """
    (
        scoped.hint("rebalance", F.col("view_id")).write.mode("errorifexists")
        .partitionBy("view_id")
        .options(**CSV_WRITE_OPTIONS, timestampNTZFormat=SECONDS_FORMAT)
        .csv(folder)
    )


def read_view_export(spark: SparkSession, folder: str) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.CLEAN_PAYMENTS.fields)
    df = (
        spark.read.schema(fields + ", view_id bigint")
        .options(**CSV_READ_OPTIONS, timestampNTZFormat=SECONDS_FORMAT)
        .csv(folder)
    )
    return df.select("view_id", *schemas.PAYMENT_COLUMNS)


def export_filtered_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every saved view's payments as CSV and return what reads back."""
    holders, payments = clean_tables_with_city(spark, source_dir)
    scoped = views.ViewScope(sources(spark, source_dir).saved_views(), holders, payments).scoped_payments()
    folder = f"{store(spark).root}/exports/views-{new_token()}"
    export_view_payments(scoped.select("view_id", *schemas.PAYMENT_COLUMNS), folder)
    # A view without payments still gets its folder, with the header alone.
    filled = {r.view_id for r in read_view_export(spark, folder).select("view_id").distinct().collect()}
    nothing = spark.createDataFrame([], schemas.CLEAN_PAYMENTS).coalesce(1)
    for view in sources(spark, source_dir).saved_views().select("view_id").distinct().collect():
        if view.view_id not in filled:
            nothing.write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/view_id={view.view_id}")
    return read_view_export(spark, folder)


def run_sql(spark: SparkSession, text: str, args=None, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run caller SQL with bound parameters (dict for :named, list for ? markers).

    The text names each of ``tables`` by its key in braces, as in ``FROM {customers}``; the
    session's own views stay as they are.
    """
    return spark.sql(text, args=args, **(tables or {}))


# Example of a parameterised question a caller asks of the stored tables.
STATUS_SINCE_SQL = """
SELECT t.transaction_status, c.account_type, COUNT(*) AS payments, CAST(SUM(t.amount) AS DOUBLE) AS value
FROM {transactions} t JOIN {customers} c ON c.customer_id = t.customer_id
WHERE t.transaction_date >= CAST(:since AS TIMESTAMP_NTZ) AND t.amount >= :min_amount
GROUP BY t.transaction_status, c.account_type
ORDER BY t.transaction_status, c.account_type
"""


def parameterised_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    holders, payments, _ = load_clean_tables(spark, source_dir)
    return run_sql(
        spark, STATUS_SINCE_SQL,
        args={"since": "2025-07-01 00:00:00", "min_amount": 1000},
        tables={"customers": holders, "transactions": payments},
    )
