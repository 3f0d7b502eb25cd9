"""Readers for the raw extracts and the small lookup tables (closures, saved views).

Every reader applies a declared schema. Raw business columns are all text: the
cleaning jobs decide how each value is interpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

HOLDERS_TABLE = "account_holders"
PAYMENTS_TABLE = "payments"
UPDATES_TABLE = "payment_updates"
CLOSURES_TABLE = "account_closures"
VIEWS_TABLE = "saved_views"


#: Session setting: how jobs get their data. ``parquet`` (default) and ``csv`` name the format
#: of the raw extracts; with ``stored``, reports read the clean tables of the last load.
SOURCE_FORMAT_KEY = "ledgerlens.source.format"
STORED = "stored"
SOURCE_FORMATS = ("parquet", "csv", STORED)


#: Text survives these settings exactly, also with commas, quotes, backslashes, line breaks and
#: outer white space; only null and the empty text become one.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
#: A quoted value may span lines, so a file is read by one task; a damaged file stops the job.
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST"}
#: Rows of one CSV file at most. One task reads a whole file, so large tables need many files.
CSV_FILE_ROWS = 500_000
#: Every value is quoted, so that no line break or blank is lost at a value's edge.
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"quoteAll": True, "maxRecordsPerFile": CSV_FILE_ROWS}
RECEIVED_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # An empty field reads as null, which the cleaning rules treat like the
        # other missing-value spellings.
        return reader.options(**CSV_READ_OPTIONS, timestampNTZFormat=RECEIVED_FORMAT).csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_raw_holders(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw holder extract: seven text columns plus extract_file and line_no."""
    return _read(spark, path, schemas.RAW_HOLDERS, fmt)


def read_raw_payments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw payment extract: eight text columns plus extract_file, line_no, received_at."""
    return _read(spark, path, schemas.RAW_PAYMENTS, fmt)


def read_closures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CLOSURES).parquet(path)


def read_saved_views(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SAVED_VIEWS).parquet(path)


class SourceTables:
    """The four input tables of one landing folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = spark.conf.get(SOURCE_FORMAT_KEY, "parquet")

    def raw_holders(self) -> DataFrame:
        return read_raw_holders(self.spark, table_path(self.source_dir, HOLDERS_TABLE, self.fmt), self.fmt)

    def raw_payments(self) -> DataFrame:
        return read_raw_payments(self.spark, table_path(self.source_dir, PAYMENTS_TABLE, self.fmt), self.fmt)

    def raw_updates(self) -> DataFrame:
        """Later lines for payments, with the columns of the payment extract."""
        return read_raw_payments(self.spark, table_path(self.source_dir, UPDATES_TABLE, self.fmt), self.fmt)

    def closures(self) -> DataFrame:
        return read_closures(self.spark, table_path(self.source_dir, CLOSURES_TABLE))

    def saved_views(self) -> DataFrame:
        return read_saved_views(self.spark, table_path(self.source_dir, VIEWS_TABLE))

