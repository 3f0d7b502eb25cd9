"""The cleaning rules restated in DuckDB SQL, as an independent check of the Spark jobs.

``CLEAN_TABLES_SQL`` is a WITH clause over the raw views ``account_holders`` and
``payments`` that defines ``customers`` and ``transactions`` (the clean tables) plus
``staged_payments`` (every raw payment row with its removal reason). Report checks
append their own SELECT to it.
"""

from ..functions.text import NULL_TOKENS, WHITE_SPACE

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _nt(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"trim({c}, '{WHITE_SPACE}')"


def _title(c: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all(lower(" + c + "), '\\p{L}+|\\P{L}+'), "
        "lambda w: upper(w[1]) || w[2:]), '')"
    )


def _clean_title(c: str, default: str | None = None) -> str:
    v = _nt(c)
    if default is not None:
        v = f"coalesce({v}, '{default}')"
    return _title(_strip(v))


def _ts_iso_datetime(s: str) -> str:
    iso = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
    return f"CASE WHEN regexp_full_match({s}, {iso}) THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END"


def _ts_day_first(s: str) -> str:
    dayfirst = "'[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]'"
    return f"CASE WHEN regexp_full_match({s}, {dayfirst}) THEN try_strptime({s}, '%d/%m/%Y %H:%M') END"


def _ts_iso_date(s: str) -> str:
    isodate = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"CASE WHEN regexp_full_match({s}, {isodate}) THEN try_strptime({s}, '%Y-%m-%d') END"


def _ts(s: str) -> str:
    return f"coalesce({_ts_iso_datetime(s)}, {_ts_day_first(s)}, {_ts_iso_date(s)})"


_AMOUNT_TEXT = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

CLEAN_TABLES_SQL = f"""
WITH holders_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_file, line_no) AS copy_rank
    FROM account_holders
),
staged_holders AS (
    SELECT customer_id,
        TRY_CAST({_strip(_nt('age'))} AS INTEGER) AS age,
        {_clean_title('gender')} AS gender,
        {_clean_title('city')} AS city,
        {_clean_title('occupation', 'Other / Unspecified')} AS occupation,
        {_clean_title('account_type')} AS account_type,
        CASE WHEN regexp_full_match({_strip(_nt('customer_since'))}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(try_strptime({_strip(_nt('customer_since'))}, '%Y-%m-%d') AS DATE) END AS customer_since,
        extract_file, line_no, copy_rank
    FROM holders_ranked
),
customers AS (
    SELECT customer_id, age, gender, city, occupation, account_type, customer_since
    FROM staged_holders WHERE copy_rank = 1 AND customer_since IS NOT NULL
),
payments_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extract_file, line_no) AS copy_rank,
        {_strip(_nt('amount'))} AS amount_text,
        {_strip(_nt('transaction_date'))} AS date_text
    FROM payments
),
payments_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, {_AMOUNT_TEXT}) THEN TRY_CAST(amount_text AS DOUBLE) END AS amount_value,
        CAST({_ts('date_text')} AS TIMESTAMP) AS ts
    FROM payments_ranked
),
staged_payments AS (
    SELECT p.transaction_id, p.customer_id, p.ts AS transaction_date,
        upper({_strip(_nt('p.transaction_type'))}) AS transaction_type,
        CASE WHEN p.amount_value > 0 THEN CAST(round_even(p.amount_value * 100, 0) / 100 AS DECIMAL(18,2)) END AS amount,
        {_clean_title('p.transaction_status')} AS transaction_status,
        {_clean_title('p.channel')} AS channel,
        {_clean_title('p.branch', 'Digital / Central Processing')} AS branch,
        p.extract_file, p.line_no, p.received_at,
        CASE WHEN p.copy_rank > 1 THEN 'duplicate'
             WHEN p.amount_value IS NOT NULL AND p.amount_value <= 0 THEN 'invalid_amount'
             WHEN p.amount_value IS NULL THEN 'missing_amount'
             WHEN p.ts IS NULL THEN 'bad_date'
             WHEN c.customer_id IS NULL THEN 'unknown_holder' END AS reason
    FROM payments_parsed p LEFT JOIN customers c ON c.customer_id = p.customer_id
),
transactions AS (
    SELECT transaction_id, customer_id, transaction_date, transaction_type, amount,
        transaction_status, channel, branch
    FROM staged_payments WHERE reason IS NULL
)
"""

# Outputs of the cleaning jobs, over the WITH clause above.
CLEAN_ACCOUNT_HOLDERS_SQL = "SELECT * FROM customers"
CLEAN_PAYMENTS_SQL = "SELECT * FROM transactions"

REJECTED_PAYMENT_ROWS_SQL = """
SELECT transaction_id, extract_file, line_no, reason FROM staged_payments WHERE reason IS NOT NULL
"""

REJECTED_HOLDER_ROWS_SQL = """
SELECT customer_id, extract_file, line_no,
       CASE WHEN copy_rank > 1 THEN 'duplicate' ELSE 'bad_date' END AS reason
FROM staged_holders WHERE copy_rank > 1 OR customer_since IS NULL
"""

ORPHAN_PAYMENTS_SQL = """
SELECT s.transaction_id, s.customer_id, s.transaction_date, s.amount,
       s.customer_id IN (SELECT customer_id FROM account_holders) AS holder_in_extract
FROM staged_payments s WHERE s.reason = 'unknown_holder'
"""

CLEANING_SUMMARY_SQL = """
SELECT 'customers' AS table_name, COUNT(*)::BIGINT AS rows_in,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, age, gender, city, occupation,
                     account_type, customer_since FROM account_holders)))::BIGINT AS duplicates,
       COUNT(*) FILTER (WHERE copy_rank > 1)::BIGINT AS removed_duplicates,
       0::BIGINT AS invalid_amounts, 0::BIGINT AS missing_amounts,
       COUNT(*) FILTER (WHERE copy_rank = 1 AND customer_since IS NULL)::BIGINT AS bad_dates,
       0::BIGINT AS orphans,
       COUNT(*) FILTER (WHERE copy_rank = 1 AND customer_since IS NOT NULL)::BIGINT AS rows_out
FROM staged_holders
UNION ALL
SELECT 'transactions', COUNT(*)::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'duplicate')::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'duplicate')::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'invalid_amount')::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'missing_amount')::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'bad_date')::BIGINT,
       COUNT(*) FILTER (WHERE reason = 'unknown_holder')::BIGINT,
       COUNT(*) FILTER (WHERE reason IS NULL)::BIGINT
FROM staged_payments
"""

LOAD_AND_VALIDATE_SQL = """
SELECT (SELECT COUNT(*) FROM customers)::BIGINT AS customer_count,
       (SELECT COUNT(DISTINCT customer_id) FROM customers)::BIGINT AS distinct_customers,
       (SELECT COUNT(*) FROM transactions)::BIGINT AS transaction_count,
       (SELECT COUNT(DISTINCT transaction_id) FROM transactions)::BIGINT AS distinct_transactions,
       (SELECT COUNT(*) FROM transactions WHERE customer_id NOT IN (SELECT customer_id FROM customers))::BIGINT
           AS orphan_transactions,
       'PASSED' AS status
"""

NULL_VIOLATION_REPORT_SQL = """
SELECT 'customers' AS table_name, column_name, violations::BIGINT AS violations FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                    COUNT(*) FILTER (WHERE age IS NULL) AS age,
                    COUNT(*) FILTER (WHERE gender IS NULL) AS gender,
                    COUNT(*) FILTER (WHERE city IS NULL) AS city,
                    COUNT(*) FILTER (WHERE occupation IS NULL) AS occupation,
                    COUNT(*) FILTER (WHERE account_type IS NULL) AS account_type,
                    COUNT(*) FILTER (WHERE customer_since IS NULL) AS customer_since FROM customers)
    ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'transactions', column_name, violations::BIGINT FROM (
    UNPIVOT (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
                    COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                    COUNT(*) FILTER (WHERE transaction_date IS NULL) AS transaction_date,
                    COUNT(*) FILTER (WHERE transaction_type IS NULL) AS transaction_type,
                    COUNT(*) FILTER (WHERE amount IS NULL) AS amount,
                    COUNT(*) FILTER (WHERE transaction_status IS NULL) AS transaction_status,
                    COUNT(*) FILTER (WHERE channel IS NULL) AS channel,
                    COUNT(*) FILTER (WHERE branch IS NULL) AS branch FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE violations)
"""

CASCADE_CLOSE_ACCOUNTS_SQL = """
SELECT c.customer_id, COUNT(t.transaction_id)::BIGINT AS payments_removed,
       COALESCE(SUM(t.amount), 0)::DECIMAL(18,2) AS value_removed
FROM customers c LEFT JOIN transactions t ON t.customer_id = c.customer_id
WHERE c.customer_id IN (SELECT customer_id FROM account_closures)
GROUP BY c.customer_id
"""

NIGHTLY_REFRESH_SQL = """
, kept_customers AS (SELECT * FROM customers WHERE customer_id NOT IN (SELECT customer_id FROM account_closures))
, kept_transactions AS (SELECT * FROM transactions WHERE customer_id NOT IN (SELECT customer_id FROM account_closures))
SELECT (SELECT COUNT(*) FROM kept_customers)::BIGINT AS customer_count,
       (SELECT COUNT(DISTINCT customer_id) FROM kept_customers)::BIGINT AS distinct_customers,
       (SELECT COUNT(*) FROM kept_transactions)::BIGINT AS transaction_count,
       (SELECT COUNT(DISTINCT transaction_id) FROM kept_transactions)::BIGINT AS distinct_transactions,
       (SELECT COUNT(*) FROM kept_transactions
        WHERE customer_id NOT IN (SELECT customer_id FROM kept_customers))::BIGINT AS orphan_transactions,
       'PASSED' AS status
"""

DATE_FORMAT_AUDIT_SQL = f"""
, classified AS (
    SELECT CASE
        WHEN {_strip(_nt('transaction_date'))} IS NULL THEN 'missing'
        WHEN {_ts_iso_datetime('t')} IS NOT NULL THEN 'iso_datetime'
        WHEN {_ts_day_first('t')} IS NOT NULL THEN 'day_first'
        WHEN {_ts_iso_date('t')} IS NOT NULL THEN 'iso_date'
        ELSE 'unparseable' END AS format,
        TRY_CAST(substr(t, 1, 2) AS INTEGER) AS first_two
    FROM (SELECT transaction_date, {_strip(_nt('transaction_date'))} AS t FROM payments)
)
SELECT format, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE format = 'day_first' AND first_two <= 12)::BIGINT AS ambiguous
FROM classified GROUP BY format
"""
