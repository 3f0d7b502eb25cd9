"""Cleaning of the raw holder and payment extracts.

Only the first delivered copy of a key (smallest extract_file, line_no) is ever
considered; it is *staged*: standardised and given the ``reason`` of the first rule
that removes it (null when it is kept). The clean tables, the quarantine of rejected
rows and the run summary are all projections of that staged frame, so they can
never disagree.

Stage order (a later rule never rescues a row an earlier one removed, and only the
first copy of a key is ever considered, so an invalid first copy loses all copies):
  holders:  duplicate -> (age must be an integer, else the job fails) -> bad_date
  payments: duplicate -> invalid_amount -> missing_amount -> bad_date -> unknown_holder

Skew: a key may be delivered very many times. The first copy is selected with a
``row_number() == 1`` filter, which Spark executes as a per-task group limit before
the shuffle, so a hot key sends one row per map task. Later copies (needed only for
the quarantine) are found by an anti join on (key, extract_file, line_no), a key
that spreads even a hot id over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates, money, text
from .joins import join_holders

OCCUPATION_DEFAULT = "Other / Unspecified"
BRANCH_DEFAULT = "Digital / Central Processing"

COPY_RANK = "copy_rank"
REASON = "reason"

DUPLICATE = "duplicate"
INVALID_AMOUNT = "invalid_amount"
MISSING_AMOUNT = "missing_amount"
BAD_DATE = "bad_date"
UNKNOWN_HOLDER = "unknown_holder"

DELIVERY_ORDER = ("extract_file", "line_no")
ARRIVAL_ORDER = ("received_at", "extract_file", "line_no")
LINE = ("extract_file", "line_no")


def first_copies(raw: DataFrame, key: str, order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """Exactly one raw row per key: the first in ``order`` (identical copies: any one)."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return raw.withColumn(COPY_RANK, rank).filter(F.col(COPY_RANK) == 1).drop(COPY_RANK)


def later_copies(raw: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """(key, extract_file, line_no) of every raw row that is not the kept first copy.

    Rows on another line than the kept one come from an anti join on the line key;
    re-deliveries of the kept line itself (identical rows) add copies - 1 rows.
    """
    kept = firsts.select(key, *LINE)
    other_lines = raw.select(key, *LINE).join(kept, [key, *LINE], "left_anti")
    repeats = (
        raw.select(key, *LINE).join(kept, [key, *LINE], "left_semi")
        .groupBy(key, *LINE).agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(key, *LINE, F.explode(F.sequence(F.lit(2), F.col("n"))).alias("copy"))
        .drop("copy")
    )
    return other_lines.unionByName(repeats)


# ---------------------------------------------------------------------------
# holders
# ---------------------------------------------------------------------------

def stage_holders(raw: DataFrame, on_bad_age: str = "fail") -> DataFrame:
    """The first copy of every holder with its cleaned values and removal reason.

    A kept copy whose age is missing or not an integer stops the job with an error
    (``on_bad_age="fail"``, the bank's rule). ``on_bad_age="drop"`` instead removes
    such holders with reason 'bad_age', for exploring damaged extracts.
    """
    age = text.strip(text.null_tokens_to_null("age")).try_cast("int")
    titles = {"gender": None, "city": None, "occupation": OCCUPATION_DEFAULT, "account_type": None}
    staged = text.with_clean_titles(first_copies(raw, "customer_id"), titles).select(
        "customer_id",
        age.alias("age"),
        *titles,
        dates.parse_iso_day("customer_since").alias("customer_since"),
        *LINE,
    )
    if on_bad_age == "fail":
        bad_age = F.raise_error(
            F.concat(F.lit("holder "), F.col("customer_id"), F.lit(" has a missing or non-integer age"))
        )
    elif on_bad_age == "drop":
        bad_age = F.lit("bad_age")
    else:
        raise ValueError("on_bad_age must be 'fail' or 'drop'")
    reason = F.when(F.col("age").isNull(), bad_age).when(F.col("customer_since").isNull(), F.lit(BAD_DATE))
    return staged.withColumn(REASON, reason)


def clean_holders(raw: DataFrame, on_bad_age: str = "fail") -> DataFrame:
    """The clean holders table: one row per surviving customer_id."""
    return stage_holders(raw, on_bad_age).filter(F.col(REASON).isNull()).select(*schemas.HOLDER_COLUMNS)


def rejected_rows(raw: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """(key, extract_file, line_no, reason) of every raw row missing from the clean
    table: staged first copies with a reason, and every later copy as 'duplicate'."""
    dropped = staged.filter(F.col(REASON).isNotNull()).select(key, *LINE, REASON)
    duplicates = later_copies(raw, staged, key).withColumn(REASON, F.lit(DUPLICATE))
    return dropped.unionByName(duplicates)


def rejected_holders(raw: DataFrame, on_bad_age: str = "fail") -> DataFrame:
    """Raw holder rows that do not reach the clean table, with the removing rule."""
    return rejected_rows(raw, stage_holders(raw, on_bad_age), "customer_id")


# ---------------------------------------------------------------------------
# payments
# ---------------------------------------------------------------------------

def clean_payment_lines(lines: DataFrame, date_order: str = "day_first") -> DataFrame:
    """Every extract line with cleaned values and the ``reason`` of the first row rule it breaks.

    Columns that the rules don't know stay.
    """
    texts = lines.withColumns({"date_text": text.strip("transaction_date"), "amount_text": text.strip("amount")})
    # Spark copies a column's whole expression into every filter on it. What a generator gives is
    # computed once, so the filters on ``reason`` don't parse each line again.
    values = F.struct(dates.payment_time("date_text", date_order).alias("parsed_time"), money.amount_value("amount_text").alias("amount_value"))
    parsed = texts.select(*texts.columns, F.inline(F.array(values))).withColumn("transaction_date", F.col("parsed_time"))
    cleaned = text.with_clean_titles(parsed.drop("date_text", "amount_text", "parsed_time"), {
        "transaction_status": None, "channel": None, "branch": BRANCH_DEFAULT,
    }).withColumn("transaction_type", text.clean_upper("transaction_type"))
    v = F.col("amount_value")
    reason = (
        F.when(v.isNotNull() & (v <= 0), F.lit(INVALID_AMOUNT))
        .when(v.isNull(), F.lit(MISSING_AMOUNT))
        .when(F.col("transaction_date").isNull(), F.lit(BAD_DATE))
    )
    return cleaned.withColumns({REASON: reason, "amount": F.when(v > 0, money.round_cents_half_even(v))})


def stage_payments(raw: DataFrame, date_order: str = "day_first",
                   copy_order: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """The first copy of every payment with cleaned values and the reason of the
    first row rule that removes it; the holder check is added by the callers.

    ``copy_order`` decides which copy of a transaction_id is the first: delivery
    order for batch loads, arrival order (received_at first) for streams.
    """
    return clean_payment_lines(first_copies(raw, "transaction_id", copy_order), date_order)


def holder_keys(holders: DataFrame) -> DataFrame:
    return holders.select("customer_id")


def clean_payments(raw: DataFrame, holders: DataFrame, date_order: str = "day_first") -> DataFrame:
    """The clean transactions table: one row per surviving transaction_id.

    Only rows that pass every row rule reach the (semi) join with the holder keys,
    so the join sees the smallest possible input.
    """
    passed = stage_payments(raw, date_order).filter(F.col(REASON).isNull())
    return join_holders(passed, holder_keys(holders), "left_semi").select(*schemas.PAYMENT_COLUMNS)


def clean_payments_with_city(raw: DataFrame, holders: DataFrame) -> DataFrame:
    """The clean transactions table with the holder's ``city``, which comes from the join that checks the holder."""
    passed = stage_payments(raw).filter(F.col(REASON).isNull())
    return join_holders(passed, holders.select("customer_id", "city")).select(*schemas.PAYMENT_COLUMNS, "city")


def check_holders(staged: DataFrame, holders: DataFrame) -> DataFrame:
    """``staged`` payments or lines whose reason also covers the holder check."""
    known = holder_keys(holders).withColumn("holder_known", F.lit(True))
    unknown = F.when(F.col("holder_known").isNull(), F.lit(UNKNOWN_HOLDER))
    return join_holders(staged, known, "left").withColumn(REASON, F.coalesce(F.col(REASON), unknown)).drop("holder_known")


def stage_payments_with_holders(raw: DataFrame, holders: DataFrame, date_order: str = "day_first") -> DataFrame:
    """Staged first copies whose reason also covers the holder check."""
    return check_holders(stage_payments(raw, date_order), holders)


def rejected_payments(raw: DataFrame, holders: DataFrame) -> DataFrame:
    """Raw payment rows that do not reach the clean table, with the first removing rule."""
    return rejected_rows(raw, stage_payments_with_holders(raw, holders), "transaction_id")


def orphan_payments(raw: DataFrame, holders: DataFrame, raw_holders: DataFrame) -> DataFrame:
    """Payments that pass every rule except the holder check.

    holder_in_extract tells whether the holder id occurs in the raw holder extract at
    all (so cleaning dropped the holder) or never arrived.
    """
    in_extract = raw_holders.select("customer_id").distinct().withColumn("holder_in_extract", F.lit(True))
    passed = stage_payments(raw).filter(F.col(REASON).isNull())
    return (
        join_holders(join_holders(passed, holder_keys(holders), "left_anti"), in_extract, "left")
        .select(
            "transaction_id", "customer_id", "transaction_date", "amount",
            F.coalesce(F.col("holder_in_extract"), F.lit(False)).alias("holder_in_extract"),
        )
    )


# ---------------------------------------------------------------------------
# run summary
# ---------------------------------------------------------------------------

def _count_reason(name: str) -> Column:
    return F.count_if(F.col(REASON) == name)


def _rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def cleaning_summary(raw_holders: DataFrame, raw_payments: DataFrame, on_bad_age: str = "fail") -> DataFrame:
    """Kept and removed row counts of both cleaning jobs, one row per table.

    ``duplicates`` follows the run-log convention: whole-row duplicates over the
    business columns for customers, repeated keys for transactions;
    ``removed_duplicates`` is always rows minus distinct keys. For each table,
    rows_out = rows_in - removed_duplicates - invalid_amounts - missing_amounts
    - bad_dates - orphans.
    """
    staged_holders = stage_holders(raw_holders, on_bad_age)
    holders = staged_holders.filter(F.col(REASON).isNull()).select(*schemas.HOLDER_COLUMNS)
    staged_payments = stage_payments_with_holders(raw_payments, holders)
    return summary_from_staged(raw_holders, staged_holders, raw_payments, staged_payments)


def summary_from_staged(raw_holders: DataFrame, staged_holders: DataFrame,
                        raw_payments: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """The cleaning summary from already staged first copies (see :func:`cleaning_summary`).

    Every figure is an aggregate (map-side combined); raw row counts enter as scalar
    subqueries.
    """
    distinct_rows = raw_holders.select(F.count_distinct(F.struct(*schemas.HOLDER_BUSINESS_COLUMNS))).scalar()
    holder_rows = _rows(raw_holders)
    customers = staged_holders.agg(
        F.count(F.lit(1)).alias("firsts"),
        _count_reason(BAD_DATE).alias("bad_dates"),
        F.count_if(F.col(REASON).isNull()).alias("rows_out"),
    ).select(
        F.lit("customers").alias("table_name"),
        holder_rows.alias("rows_in"),
        (holder_rows - distinct_rows).alias("duplicates"),
        (holder_rows - F.col("firsts")).alias("removed_duplicates"),
        F.lit(0).cast("bigint").alias("invalid_amounts"),
        F.lit(0).cast("bigint").alias("missing_amounts"),
        "bad_dates",
        F.lit(0).cast("bigint").alias("orphans"),
        "rows_out",
    )
    payment_rows = _rows(raw_payments)
    payments = staged_payments.agg(
        F.count(F.lit(1)).alias("firsts"),
        _count_reason(INVALID_AMOUNT).alias("invalid_amounts"),
        _count_reason(MISSING_AMOUNT).alias("missing_amounts"),
        _count_reason(BAD_DATE).alias("bad_dates"),
        _count_reason(UNKNOWN_HOLDER).alias("orphans"),
        F.count_if(F.col(REASON).isNull()).alias("rows_out"),
    ).select(
        F.lit("transactions").alias("table_name"),
        payment_rows.alias("rows_in"),
        (payment_rows - F.col("firsts")).alias("duplicates"),
        (payment_rows - F.col("firsts")).alias("removed_duplicates"),
        "invalid_amounts", "missing_amounts", "bad_dates", "orphans", "rows_out",
    )
    return customers.unionByName(payments)


def roundtrip_differences(expected: DataFrame, actual: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows of ``expected`` missing from ``actual`` ('dropped') or differing in any
    column ('changed'), compared null-safely; one row per key of ``expected``."""
    others = [c for c in expected.columns if c != key]
    renamed = actual.select(key, *[F.col(c).alias(f"actual_{c}") for c in others]).withColumn("present", F.lit(True))
    joined = expected.join(renamed, key, "left")
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"actual_{c}"))
    outcome = F.when(F.col("present").isNull(), F.lit("dropped")).when(~same, F.lit("changed"))
    return joined.select(key, outcome.alias("outcome")).filter(F.col("outcome").isNotNull())
