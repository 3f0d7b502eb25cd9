"""Quality reports over the raw extracts: duplicates, column profiles, date layouts,
how each raw spelling of a category is standardised, and payments whose re-sent
copies settled a first Pending delivery.

Column-wise profiles unpivot the business columns into a long (column, value)
form and aggregate twice: first per distinct value (map-side combined, so a hot
value such as 'Success' costs one row per task), then per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import dates, text
from .cleaning import BRANCH_DEFAULT, OCCUPATION_DEFAULT


def _duplicate_report(raw: DataFrame, key: str, business_columns: list[str]) -> DataFrame:
    """Every key delivered more than once: copies, distinct versions, kept copy, changed columns.

    Two aggregations and no join: raw rows are first reduced to their distinct
    versions (all business columns, nulls equal) with the version's copy count and
    first delivery line, then versions are reduced per key. Both steps combine map
    side, so a key delivered a million times costs a few rows per task.
    """
    versions = raw.groupBy(*business_columns).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("extract_file", "line_no")).alias("first"),
    )
    others = [c for c in business_columns if c != key]
    # A column changed unless all versions hold the same value (all null, or no null
    # and min = max).
    per_key = versions.groupBy(key).agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("first").alias("kept"),
        *[
            (
                ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
                | (F.min(c) != F.max(c))
            ).alias(f"changed_{c}")
            for c in others
        ],
    ).filter(F.col("copies") >= 2)
    changed = F.filter(
        F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in sorted(others)]),
        lambda x: x.isNotNull(),
    )
    return per_key.select(
        key,
        F.col("copies").cast("bigint").alias("copies"),
        F.col("distinct_versions").cast("bigint").alias("distinct_versions"),
        F.col("kept.extract_file").alias("kept_extract_file"),
        F.col("kept.line_no").alias("kept_line_no"),
        changed.alias("changed_columns"),
    )


def duplicate_payment_report(raw_payments: DataFrame) -> DataFrame:
    return _duplicate_report(raw_payments, "transaction_id", schemas.PAYMENT_BUSINESS_COLUMNS)


def duplicate_holder_report(raw_holders: DataFrame) -> DataFrame:
    return _duplicate_report(raw_holders, "customer_id", schemas.HOLDER_BUSINESS_COLUMNS)


def _long_form(raw: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    return raw.select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        .alias("cell"),
    ).select("table_name", "cell.column_name", "cell.value")


def raw_column_profile(raw_holders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per raw business column: rows, missing values, padded values, distinct values.

    Missing = null or a missing-value spelling; padded and distinct values count the
    non-null raw values exactly as written (a spelling such as 'NA' is a distinct
    value that is also counted as missing).
    """
    names = [("account_holders", c) for c in schemas.HOLDER_BUSINESS_COLUMNS] + [("payments", c) for c in schemas.PAYMENT_BUSINESS_COLUMNS]

    def cells(raw: DataFrame, table: str) -> DataFrame:
        # Most values occur once, so a number instead of both names makes every row of the shuffle shorter.
        return raw.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("cell"), F.col(c).alias("value")) for i, (t, c) in enumerate(names) if t == table])))

    per_value = cells(raw_holders, "account_holders").unionByName(cells(raw_payments, "payments")).groupBy("cell", "value").agg(
        F.count(F.lit(1)).alias("n"))
    missing = text.is_null_token(F.col("value"))
    return per_value.groupBy("cell").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(text.is_padded(F.col("value")), F.col("n")).otherwise(0)).alias("padded_values"),
        F.count("value").alias("distinct_values"),
    ).select(
        *[F.get(F.array(*[F.lit(n[k]) for n in names]), F.col("cell")).alias(name) for k, name in enumerate(("table_name", "column_name"))],
        *[F.col(c).cast("bigint").alias(c) for c in ("total_rows", "null_values", "padded_values", "distinct_values")],
    )


def date_format_audit(raw_payments: DataFrame) -> DataFrame:
    """Raw payment times counted by layout, with day-first values a month-first reader misplaces."""
    fmt = dates.date_format_class(F.col("transaction_date"))
    return (
        raw_payments.select(fmt.alias("format"), F.col("transaction_date"))
        .groupBy("format")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if((F.col("format") == "day_first") & dates.day_first_is_ambiguous(F.col("transaction_date")))
            .alias("ambiguous"),
        )
    )


# (raw table, column, cleaning rule) for every categorical column.
_CATEGORY_RULES = (
    ("account_holders", "gender", lambda c: text.clean_title(c)),
    ("account_holders", "city", lambda c: text.clean_title(c)),
    ("account_holders", "occupation", lambda c: text.clean_title(c, OCCUPATION_DEFAULT)),
    ("account_holders", "account_type", lambda c: text.clean_title(c)),
    ("payments", "transaction_type", lambda c: text.clean_upper(c)),
    ("payments", "transaction_status", lambda c: text.clean_title(c)),
    ("payments", "channel", lambda c: text.clean_title(c)),
    ("payments", "branch", lambda c: text.clean_title(c, BRANCH_DEFAULT)),
)


def category_standardisation_map(raw_holders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Every raw spelling of each categorical column, its cleaned value and frequency.

    Raw values are counted first; the cleaning rule then runs once per distinct
    spelling instead of once per row.
    """
    parts = []
    for table, raw in (("account_holders", raw_holders), ("payments", raw_payments)):
        cols = [c for t, c, _ in _CATEGORY_RULES if t == table]
        counted = _long_form(raw, table, cols).groupBy("table_name", "column_name", "value").agg(
            F.count(F.lit(1)).alias("rows")
        )
        clean = None
        for t, c, rule in _CATEGORY_RULES:
            if t != table:
                continue
            branch = rule(F.col("value"))
            clean = F.when(F.col("column_name") == c, branch) if clean is None else clean.when(
                F.col("column_name") == c, branch
            )
        parts.append(counted.select(
            "table_name", "column_name", F.col("value").alias("raw_value"), clean.alias("clean_value"),
            F.col("rows").cast("bigint").alias("rows"),
        ))
    return parts[0].unionByName(parts[1])


SETTLED_STATUSES = ("Success", "Failed")


def pending_settlements(raw_payments: DataFrame) -> DataFrame:
    """Payments first delivered as Pending and re-sent later with a settled status.

    The cleaner keeps the first delivered copy, so such payments stay Pending in the
    clean table; this list lets them be reconciled. Per payment: the first copy, the
    first later copy whose cleaned status is Success or Failed, and the hours
    between the two deliveries. Built with min_by aggregates (map-side combined), so
    a payment delivered many times costs one row per task before the shuffle.
    """
    status = text.clean_title("transaction_status")
    line = F.struct("extract_file", "line_no")
    settled = status.isin(*SETTLED_STATUSES)
    copy = F.struct(status.alias("status"), F.col("received_at"), F.col("extract_file"), F.col("line_no"))
    per_payment = raw_payments.groupBy("transaction_id").agg(
        F.min_by(copy, line).alias("first"),
        F.min_by(copy, F.when(settled, line)).alias("settle"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("first.received_at"), F.col("settle.received_at"))
    return per_payment.filter(
        (F.col("first.status") == "Pending") & F.col("settle").isNotNull()
    ).select(
        "transaction_id",
        F.col("first.extract_file").alias("first_extract_file"),
        F.col("settle.extract_file").alias("settled_extract_file"),
        F.col("settle.status").alias("settled_status"),
        F.col("first.received_at").alias("first_received_at"),
        F.col("settle.received_at").alias("settled_received_at"),
        F.round(delay / F.lit(3_600_000_000.0), 2).alias("settlement_hours"),
    )


def _profile_duckdb() -> str:
    from .cleaning_sql import _TOKENS

    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value FROM {table}"
        for table, cols in (("account_holders", schemas.HOLDER_BUSINESS_COLUMNS),
                            ("payments", schemas.PAYMENT_BUSINESS_COLUMNS))
        for c in cols
    ]
    return (
        "WITH long AS (\n    " + "\n    UNION ALL ".join(parts) + "\n)\n"
        "SELECT table_name, column_name, COUNT(*)::BIGINT AS total_rows,\n"
        f"       COUNT(*) FILTER (WHERE value IS NULL OR value IN ({_TOKENS}))::BIGINT AS null_values,\n"
        f"       COUNT(*) FILTER (WHERE value <> trim(value, '{text.WHITE_SPACE}'))::BIGINT AS padded_values,\n"
        "       COUNT(DISTINCT value)::BIGINT AS distinct_values\n"
        "FROM long GROUP BY table_name, column_name\n"
    )


# DuckDB oracle over the raw views `account_holders` and `payments`.
RAW_COLUMN_PROFILE_DUCKDB = _profile_duckdb()


UPDATABLE_HOLDER_FIELDS = ("age", "gender", "city", "occupation", "account_type", "customer_since")


def holder_updates(raw_holders: DataFrame) -> DataFrame:
    """Holders re-sent later with a different profile, which the clean table ignores.

    The cleaner keeps a holder's first delivered copy; this report compares that copy
    with the latest delivered one, both with the cleaning rules applied (so case and
    padding alone are no change), and names the fields that differ. Built with
    min_by/max_by aggregates, combined map side.
    """
    cleaned = F.struct(
        text.strip(text.null_tokens_to_null("age")).try_cast("int").alias("age"),
        text.clean_title("gender").alias("gender"),
        text.clean_title("city").alias("city"),
        text.clean_title("occupation", OCCUPATION_DEFAULT).alias("occupation"),
        text.clean_title("account_type").alias("account_type"),
        dates.parse_iso_day("customer_since").alias("customer_since"),
        F.col("extract_file"),
    )
    line = F.struct("extract_file", "line_no")
    per_holder = raw_holders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(cleaned, line).alias("first"),
        F.max_by(cleaned, line).alias("latest"),
    )
    changed = F.filter(
        F.array(*[
            F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in UPDATABLE_HOLDER_FIELDS
        ]),
        lambda x: x.isNotNull(),
    )
    return per_holder.withColumn("changed_fields", changed).filter(F.size("changed_fields") > 0).select(
        "customer_id",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("first.extract_file").alias("first_extract_file"),
        F.col("latest.extract_file").alias("latest_extract_file"),
        "changed_fields",
        *[F.col(f"{v}.{c}").alias(f"{v}_{c}") for c in ("age", "city", "account_type") for v in ("first", "latest")],
    )


def _added_queries_duckdb() -> tuple[str, str]:
    from .cleaning_sql import _clean_title, _nt, _strip

    since = _strip(_nt("customer_since"))
    holders = f"""
WITH r AS (
    SELECT customer_id, extract_file, line_no,
           TRY_CAST({_strip(_nt('age'))} AS INTEGER) AS age,
           {_clean_title('gender')} AS gender, {_clean_title('city')} AS city,
           {_clean_title('occupation', OCCUPATION_DEFAULT)} AS occupation,
           {_clean_title('account_type')} AS account_type,
           CASE WHEN regexp_full_match({since}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime({since}, '%Y-%m-%d') AS DATE) END AS customer_since
    FROM account_holders
), g AS (
    SELECT customer_id, COUNT(*) AS copies,
           arg_min(struct_pack(age := age, gender := gender, city := city, occupation := occupation,
                               account_type := account_type, customer_since := customer_since,
                               extract_file := extract_file), (extract_file, line_no)) AS f,
           arg_max(struct_pack(age := age, gender := gender, city := city, occupation := occupation,
                               account_type := account_type, customer_since := customer_since,
                               extract_file := extract_file), (extract_file, line_no)) AS l
    FROM r GROUP BY customer_id
), c AS (
    SELECT *, list_filter([{', '.join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in UPDATABLE_HOLDER_FIELDS)}],
                          lambda x: x IS NOT NULL) AS changed_fields
    FROM g
)
SELECT customer_id, copies::BIGINT AS copies, f.extract_file AS first_extract_file,
       l.extract_file AS latest_extract_file, changed_fields,
       f.age AS first_age, l.age AS latest_age, f.city AS first_city, l.city AS latest_city,
       f.account_type AS first_account_type, l.account_type AS latest_account_type
FROM c WHERE len(changed_fields) > 0
"""
    payments = f"""
WITH r AS (
    SELECT transaction_id, extract_file, line_no, received_at,
           {_clean_title('transaction_status')} AS status
    FROM payments
), g AS (
    SELECT transaction_id,
           arg_min(struct_pack(status := status, received_at := received_at, extract_file := extract_file),
                   (extract_file, line_no)) AS f,
           arg_min(struct_pack(status := status, received_at := received_at, extract_file := extract_file),
                   (extract_file, line_no)) FILTER (WHERE status IN ('Success', 'Failed')) AS s
    FROM r GROUP BY transaction_id
)
SELECT transaction_id, f.extract_file AS first_extract_file, s.extract_file AS settled_extract_file,
       s.status AS settled_status, f.received_at AS first_received_at, s.received_at AS settled_received_at,
       ROUND((epoch_us(s.received_at) - epoch_us(f.received_at)) / 3600000000.0, 2) AS settlement_hours
FROM g WHERE f.status = 'Pending' AND s IS NOT NULL
"""
    return holders, payments


# DuckDB oracles over the raw views `account_holders` and `payments`.
HOLDER_UPDATES_DUCKDB, PENDING_SETTLEMENTS_DUCKDB = _added_queries_duckdb()
