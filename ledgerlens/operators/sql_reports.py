"""The bank's fourteen fixed SQL reports, in Spark SQL over the clean tables.

Each report is a Spark SQL text run with ``spark.sql(text, customers=H,
transactions=P)``; the clean tables are passed as DataFrames, so no global view
names are needed. Money sums are exact decimals rounded half up and returned as
double. Shares use the scalar "all rows" total as a window over the already
aggregated groups (a handful of rows), never a second scan. The ``*_DUCKDB``
constants state the same reports in DuckDB SQL over the tables ``customers`` and
``transactions``; they serve as the test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOTAL_SUCCESS_VALUE = """
SELECT CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_transaction_value
FROM {transactions} WHERE transaction_status = 'Success'
"""

TRANSACTION_COUNT = """
SELECT COUNT(*) AS total_transactions FROM {transactions}
"""

SUCCESS_COUNT = """
SELECT COUNT(*) AS successful_transactions FROM {transactions} WHERE transaction_status = 'Success'
"""

FAILED_COUNT = """
SELECT COUNT(*) AS failed_transactions FROM {transactions} WHERE transaction_status = 'Failed'
"""

AVG_SUCCESS_VALUE = """
SELECT CAST(ROUND(try_divide(SUM(amount), CAST(COUNT(*) AS DECIMAL(20,0))), 2) AS DOUBLE) AS avg_transaction_value
FROM {transactions} WHERE transaction_status = 'Success'
"""

MONTHLY_TREND_SQL = """
SELECT date_format(transaction_date, 'yyyy-MM') AS month,
       COUNT(*) AS total_transactions,
       CAST(ROUND(COALESCE(SUM(CASE WHEN transaction_status = 'Success' THEN amount END), 0), 2) AS DOUBLE)
           AS total_value,
       CAST(ROUND(try_divide(SUM(CASE WHEN transaction_status = 'Success' THEN amount END),
                             CAST(COUNT_IF(transaction_status = 'Success') AS DECIMAL(20,0))), 2) AS DOUBLE)
           AS avg_value
FROM {transactions}
GROUP BY date_format(transaction_date, 'yyyy-MM')
ORDER BY month
"""

TYPE_SUCCESS_REPORT = """
WITH by_type AS (
    SELECT transaction_type,
           COUNT(*) AS all_rows,
           COUNT_IF(transaction_status = 'Success') AS txn_count,
           SUM(CASE WHEN transaction_status = 'Success' THEN amount END) AS success_sum
    FROM {transactions} GROUP BY transaction_type
), shared AS (
    SELECT *, SUM(all_rows) OVER () AS total_rows FROM by_type
)
SELECT transaction_type, txn_count,
       CAST(ROUND(success_sum, 2) AS DOUBLE) AS total_amount,
       CAST(ROUND(try_divide(success_sum, CAST(txn_count AS DECIMAL(20,0))), 2) AS DOUBLE) AS avg_amount,
       ROUND(100D * txn_count / total_rows, 2) AS volume_share_pct
FROM shared WHERE txn_count > 0
ORDER BY total_amount DESC, transaction_type ASC
"""

BRANCH_SUCCESS_REPORT = """
SELECT branch,
       COUNT(*) AS transaction_count,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_branch_value,
       CAST(ROUND(try_divide(SUM(amount), CAST(COUNT(*) AS DECIMAL(20,0))), 2) AS DOUBLE) AS avg_branch_amount
FROM {transactions} WHERE transaction_status = 'Success'
GROUP BY branch
ORDER BY total_branch_value DESC, branch ASC
"""

# Aggregate per customer first (customer_id is the holders' key), then join the
# ten winners' profile: the join sees one row per paying customer, not per payment.
TOP_SPENDERS_SQL = """
WITH spend AS (
    SELECT customer_id, COUNT(*) AS total_transactions, SUM(amount) AS spend
    FROM {transactions} WHERE transaction_status = 'Success'
    GROUP BY customer_id
)
SELECT c.customer_id, c.city, c.occupation, c.account_type, s.total_transactions,
       CAST(ROUND(s.spend, 2) AS DOUBLE) AS total_spend
FROM spend s JOIN {customers} c ON c.customer_id = s.customer_id
ORDER BY total_spend DESC, c.customer_id ASC
LIMIT 10
"""

CUSTOMER_ACTIVITY = """
WITH activity AS (
    SELECT customer_id, COUNT(*) AS n, SUM(amount) AS total, MAX(transaction_date) AS last_ts
    FROM {transactions} GROUP BY customer_id
)
SELECT c.customer_id, c.city, c.account_type,
       COALESCE(a.n, 0) AS transaction_count,
       CAST(ROUND(COALESCE(a.total, 0), 2) AS DOUBLE) AS total_amount,
       a.last_ts AS last_transaction_date
FROM {customers} c LEFT JOIN activity a ON a.customer_id = c.customer_id
ORDER BY transaction_count DESC, c.customer_id ASC
"""

ACTIVE_INACTIVE_CUSTOMERS = """
WITH counts AS (
    SELECT (SELECT COUNT(DISTINCT customer_id) FROM {transactions}
            WHERE transaction_status = 'Success') AS active_customers,
           (SELECT COUNT(*) FROM {customers}) AS holders
)
SELECT active_customers,
       holders - active_customers AS inactive_customers,
       ROUND(try_divide(100D * active_customers, holders), 2) AS active_rate_pct
FROM counts
"""

CHANNEL_FAILURE_RATES = """
SELECT channel,
       COUNT(*) AS total_transactions,
       COUNT_IF(transaction_status = 'Failed') AS failed_count,
       ROUND(100D * COUNT_IF(transaction_status = 'Failed') / COUNT(*), 2) AS failure_rate_pct,
       ROUND(100D * COUNT_IF(transaction_status = 'Success') / COUNT(*), 2) AS success_rate_pct
FROM {transactions}
GROUP BY channel
ORDER BY failure_rate_pct DESC, channel ASC
"""

CHANNEL_DISTRIBUTION = """
WITH by_channel AS (
    SELECT channel, COUNT(*) AS txn_count, SUM(amount) AS value
    FROM {transactions} GROUP BY channel
)
SELECT channel, txn_count,
       CAST(ROUND(value, 2) AS DOUBLE) AS total_value,
       ROUND(100D * txn_count / SUM(txn_count) OVER (), 2) AS percentage_share
FROM by_channel
ORDER BY txn_count DESC, channel ASC
"""

CITY_ACCOUNT_MIX = """
WITH by_city AS (
    SELECT city,
           COUNT(*) AS total_customers,
           COUNT_IF(account_type = 'Savings') AS savings_count,
           COUNT_IF(account_type = 'Salary') AS salary_count,
           COUNT_IF(account_type = 'Current') AS current_count
    FROM {customers} GROUP BY city
)
SELECT city, total_customers,
       ROUND(100D * total_customers / SUM(total_customers) OVER (), 2) AS city_customer_pct,
       savings_count, salary_count, current_count
FROM by_city
ORDER BY total_customers DESC, city ASC
"""

REPORTS = {
    "total_success_value": TOTAL_SUCCESS_VALUE,
    "transaction_count": TRANSACTION_COUNT,
    "success_count": SUCCESS_COUNT,
    "failed_count": FAILED_COUNT,
    "avg_success_value": AVG_SUCCESS_VALUE,
    "monthly_trend_sql": MONTHLY_TREND_SQL,
    "type_success_report": TYPE_SUCCESS_REPORT,
    "branch_success_report": BRANCH_SUCCESS_REPORT,
    "top_spenders_sql": TOP_SPENDERS_SQL,
    "customer_activity": CUSTOMER_ACTIVITY,
    "active_inactive_customers": ACTIVE_INACTIVE_CUSTOMERS,
    "channel_failure_rates": CHANNEL_FAILURE_RATES,
    "channel_distribution": CHANNEL_DISTRIBUTION,
    "city_account_mix": CITY_ACCOUNT_MIX,
}


def run_report(spark: SparkSession, name: str, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Run one named report over the given clean tables."""
    text = REPORTS[name]
    tables = {}
    if "{customers}" in text:
        tables["customers"] = customers
    if "{transactions}" in text:
        tables["transactions"] = transactions
    return spark.sql(text, **tables)


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over tables `customers` and `transactions`.
# ---------------------------------------------------------------------------

TOTAL_SUCCESS_VALUE_DUCKDB = """
SELECT CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_transaction_value
FROM transactions WHERE transaction_status = 'Success'
"""

TRANSACTION_COUNT_DUCKDB = "SELECT COUNT(*)::BIGINT AS total_transactions FROM transactions"

SUCCESS_COUNT_DUCKDB = """
SELECT COUNT(*)::BIGINT AS successful_transactions FROM transactions WHERE transaction_status = 'Success'
"""

FAILED_COUNT_DUCKDB = """
SELECT COUNT(*)::BIGINT AS failed_transactions FROM transactions WHERE transaction_status = 'Failed'
"""

AVG_SUCCESS_VALUE_DUCKDB = """
SELECT CAST(ROUND(SUM(amount)::DECIMAL(38,12) / NULLIF(COUNT(*), 0), 2) AS DOUBLE) AS avg_transaction_value
FROM transactions WHERE transaction_status = 'Success'
"""

MONTHLY_TREND_SQL_DUCKDB = """
SELECT strftime(transaction_date, '%Y-%m') AS month,
       COUNT(*)::BIGINT AS total_transactions,
       CAST(ROUND(COALESCE(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0), 2) AS DOUBLE) AS total_value,
       CAST(ROUND((SUM(amount) FILTER (WHERE transaction_status = 'Success'))::DECIMAL(38,12)
             / NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'Success'), 0), 2) AS DOUBLE) AS avg_value
FROM transactions GROUP BY 1 ORDER BY 1
"""

ACTIVE_INACTIVE_CUSTOMERS_DUCKDB = """
SELECT a::BIGINT AS active_customers, (n - a)::BIGINT AS inactive_customers,
       ROUND(100.0 * a / NULLIF(n, 0), 2) AS active_rate_pct
FROM (SELECT (SELECT COUNT(DISTINCT customer_id) FROM transactions WHERE transaction_status = 'Success') AS a,
             (SELECT COUNT(*) FROM customers) AS n)
"""

CHANNEL_FAILURE_RATES_DUCKDB = """
SELECT channel, COUNT(*)::BIGINT AS total_transactions,
       COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS failed_count,
       ROUND(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Failed') / COUNT(*), 2) AS failure_rate_pct,
       ROUND(100.0 * COUNT(*) FILTER (WHERE transaction_status = 'Success') / COUNT(*), 2) AS success_rate_pct
FROM transactions GROUP BY channel ORDER BY failure_rate_pct DESC, channel
"""

CITY_ACCOUNT_MIX_DUCKDB = """
SELECT city, COUNT(*)::BIGINT AS total_customers,
       ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM customers), 2) AS city_customer_pct,
       COUNT(*) FILTER (WHERE account_type = 'Savings')::BIGINT AS savings_count,
       COUNT(*) FILTER (WHERE account_type = 'Salary')::BIGINT AS salary_count,
       COUNT(*) FILTER (WHERE account_type = 'Current')::BIGINT AS current_count
FROM customers GROUP BY city ORDER BY total_customers DESC, city
"""

REPORTS_DUCKDB = {
    "total_success_value": TOTAL_SUCCESS_VALUE_DUCKDB,
    "transaction_count": TRANSACTION_COUNT_DUCKDB,
    "success_count": SUCCESS_COUNT_DUCKDB,
    "failed_count": FAILED_COUNT_DUCKDB,
    "avg_success_value": AVG_SUCCESS_VALUE_DUCKDB,
    "monthly_trend_sql": MONTHLY_TREND_SQL_DUCKDB,
    "active_inactive_customers": ACTIVE_INACTIVE_CUSTOMERS_DUCKDB,
    "channel_failure_rates": CHANNEL_FAILURE_RATES_DUCKDB,
    "city_account_mix": CITY_ACCOUNT_MIX_DUCKDB,
}
