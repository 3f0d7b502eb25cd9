"""A folder of Parquet tables with an append-only commit log.

Writers never delete or overwrite files. Replacing a table writes a new version
folder and then appends one row to the table's commit log (``<table>/_commits``);
readers take the newest committed version, so a job that dies half-way leaves the
previous version in force. Each table has its own log, so reading one touches only
that table's commits; tables that belong together become current by one record in a
log of releases (``_releases``). Appending (incremental loads, streaming batches) writes one part folder
per batch key; a batch key that is already committed is skipped, which makes a
re-run after a crash add nothing twice. Old versions stay until an operator
expires them with the file system's own tools.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RELEASES = "_releases"
LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("token", T.StringType()),
])


def new_token() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit records read by this instance, kept current with its own commits, so
        # a job that appends batch after batch reads each table's log only once.
        self._known: dict[str, list[dict]] = {}
        self._releases: list[dict] | None = None

    # -- commit log ---------------------------------------------------------
    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_commits"

    def _commit(self, table: str, kind: str, batch: str | None, path: str, token: str) -> None:
        row = [(table, kind, batch, path, token)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(table))
        if table in self._known:
            self._known[table].append({"kind": kind, "batch": batch, "path": path, "token": token})

    def _read_log(self, path: str) -> list[dict]:
        try:
            return [r.asDict() for r in self.spark.read.schema(LOG_SCHEMA).parquet(path).collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _entries(self, table: str, kind: str) -> list[dict]:
        """Commit records of one table and kind, oldest first (a handful of rows)."""
        if table not in self._known:
            self._known[table] = self._read_log(self._log_path(table))
        return sorted((e for e in self._known[table] if e["kind"] == kind), key=lambda e: e["token"])

    # -- whole-table versions -----------------------------------------------
    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a version of ``table`` that is not current yet; returns its folder."""
        path = f"{self.root}/{table}/v-{new_token()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, table: str, path: str) -> None:
        """Make the version in ``path`` the current one."""
        self._commit(table, "version", None, path, new_token())

    def publish_together(self, paths: Mapping[str, str]) -> None:
        """Make one version of each table in ``paths`` current at the same moment.

        All records are in one file, which appears as a whole: a reader that keeps to one store
        instance sees either all the new versions or none.
        """
        token = new_token()
        rows = [(table, "version", None, path, token) for table, path in paths.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{RELEASES}")
        self._releases = None

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version of ``table``; returns its folder."""
        path = self.write(table, df, partition_by)
        self.publish(table, path)
        return path

    def current_path(self, table: str) -> str | None:
        if self._releases is None:
            self._releases = self._read_log(f"{self.root}/{RELEASES}")
        released = [e for e in self._releases if e["table_name"] == table]
        newest = max([*self._entries(table, "version"), *released], key=lambda e: e["token"], default=None)
        return newest["path"] if newest else None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise LookupError(f"table {table!r} has no committed version in {self.root}")
        return self.read_path(path, schema)

    def read_path(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """A version folder returned by :meth:`replace`, without consulting the log."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- append-only parts ----------------------------------------------------
    def committed_batches(self, table: str) -> set[str]:
        return {e["batch"] for e in self._entries(table, "part")}

    def append(self, table: str, df: DataFrame, batch: str) -> bool:
        """Add ``df`` as the part of ``batch``; False (and nothing written) if already committed."""
        if batch in self.committed_batches(table):
            return False
        token = new_token()
        path = f"{self.root}/{table}/part-{token}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(table, "part", batch, path, token)
        return True

    def read_parts(self, table: str, schema: T.StructType, before: str | None = None) -> DataFrame:
        """Union of the first committed part of every batch (empty frame when none).

        ``before`` keeps only batches whose key sorts strictly before it, which lets a
        re-run batch see exactly the state it saw the first time.
        """
        first: dict[str, str] = {}
        for e in self._entries(table, "part"):
            if before is not None and e["batch"] >= before:
                continue
            first.setdefault(e["batch"], e["path"])
        if not first:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*first.values())
