"""Declared schemas of the raw extracts and of the clean tables.

Raw extracts are read with these schemas instead of inferring one, so a changed
extract fails loudly at read time rather than silently changing types.
"""

from pyspark.sql import types as T

HOLDER_BUSINESS_COLUMNS = [
    "customer_id", "age", "gender", "city", "occupation", "account_type", "customer_since",
]
PAYMENT_BUSINESS_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "transaction_type", "amount",
    "transaction_status", "channel", "branch",
]

RAW_HOLDERS = T.StructType(
    [T.StructField(c, T.StringType()) for c in HOLDER_BUSINESS_COLUMNS]
    + [T.StructField("extract_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

RAW_PAYMENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in PAYMENT_BUSINESS_COLUMNS]
    + [
        T.StructField("extract_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CLOSURES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

SAVED_VIEWS = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("cities", T.ArrayType(T.StringType())),
    T.StructField("branches", T.ArrayType(T.StringType())),
    T.StructField("txn_types", T.ArrayType(T.StringType())),
    T.StructField("statuses", T.ArrayType(T.StringType())),
    T.StructField("channels", T.ArrayType(T.StringType())),
])

MONEY = T.DecimalType(18, 2)

CLEAN_HOLDERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("customer_since", T.DateType()),
])

CLEAN_PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("branch", T.StringType()),
])

HOLDER_COLUMNS = [f.name for f in CLEAN_HOLDERS.fields]
PAYMENT_COLUMNS = [f.name for f in CLEAN_PAYMENTS.fields]
