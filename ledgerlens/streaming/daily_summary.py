"""The dashboard's daily summary, kept current while payments and their corrections stream in.

The store holds two lines per payment: the first one of the payment extract, which decides
whether the payment counts, and the latest valid one, which gives its values. Every micro-batch
adds a part with these two among its own lines, and looks up the earlier parts only for the
payments that it has lines for. When a payment changes, its old line is taken out of its group and
the new one is put in; only these movements, summed by group, enter the summary. The order in
which lines arrive doesn't matter, nor do repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import cleaning, corrections
from ..sources import TableStore
from .payments import batch_key

GROUP = ["day", "transaction_type", "channel"]
COUNTS = {"success_payments": "Success", "failed_payments": "Failed", "pending_payments": "Pending"}
SUMMARY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("transaction_type", T.StringType()), T.StructField("channel", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("payments", *COUNTS)], T.StructField("success_value", schemas.MONEY)])
#: A cleaned line; its place comes first, so lines compare by their order.
LINE = T.StructType([
    T.StructField("place", T.StructType([T.StructField("extract_file", T.StringType()), T.StructField("line_no", T.LongType()),
                                         T.StructField(corrections.LATER, T.IntegerType())])),
    T.StructField("sound", T.BooleanType()), *SUMMARY.fields[:len(GROUP)],
    T.StructField("transaction_status", T.StringType()), T.StructField("amount", schemas.MONEY)])
#: What one batch knows of a payment.
DECISIVE = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("first", LINE), T.StructField("latest", LINE),
    T.StructField("batch", T.StringType())])


def decisive_lines(lines: DataFrame, holders: DataFrame) -> DataFrame:
    """The first payment line and the latest valid line of every payment among raw ``lines``."""
    sound = F.isnull(cleaning.REASON)
    checked = cleaning.check_holders(cleaning.clean_payment_lines(lines), holders).withColumns(
        {"sound": sound, "day": F.to_date("transaction_date"), "place": F.struct(*corrections.PLACE)})
    line = F.struct(*LINE.names)
    found = checked.groupBy("transaction_id").agg(
        F.min(F.when(F.col(corrections.LATER) == 0, line)).alias("first"),
        F.max(F.when(sound & F.isnotnull("transaction_status"), line)).alias("latest"))
    return found.filter(F.isnotnull("first") | F.isnotnull("latest"))


def _current(first: Column, latest: Column) -> Column:
    """The line that gives a payment its values; null if its first line broke a rule or hasn't come."""
    return F.when(first.sound, F.when(latest.place > first.place, latest).otherwise(first))


def summed_movements(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the lines of a batch change in each group of the summary; figures may be negative.

    ``new`` has one row per payment; ``earlier`` has those of all batches before.
    """
    known = earlier.join(new.select("transaction_id"), "transaction_id", "left_semi").groupBy("transaction_id").agg(
        F.min("first").alias("known_first"), F.max("latest").alias("known_latest"))
    before = _current(F.col("known_first"), F.col("known_latest"))
    after = _current(F.least("known_first", "first"), F.greatest("known_latest", "latest"))
    changed = new.join(known, "transaction_id", "left").select(before.alias("before"), after.alias("after")).filter(
        ~F.col("before").eqNullSafe(F.col("after")))
    moved = changed.select(F.inline(F.array(
        F.struct(F.col("before").alias("line"), F.lit(-1).alias("n")), F.struct(F.col("after").alias("line"), F.lit(1).alias("n")))))
    status = F.col("transaction_status")
    value = F.sum(F.when(status == "Success", F.col("amount") * F.col("n")).otherwise(F.lit(0)))
    return moved.filter(F.isnotnull("line")).select("n", "line.*").groupBy(*GROUP).agg(
        F.sum("n").alias("payments"), *[F.sum(F.when(status == s, F.col("n")).otherwise(0)).alias(c) for c, s in COUNTS.items()],
        value.cast(schemas.MONEY).alias("success_value"))


class LiveDailySummary:
    """Keeps the summary table current; every batch ends with a new version of it."""

    def __init__(self, st: TableStore, namespace: str):
        self.store = st
        self.lines_table = f"{namespace}/decisive_lines"
        self.movements_table = f"{namespace}/summed_movements"
        self.summary_table = f"{namespace}/daily_summary"
        self.checkpoint = f"{st.root}/{namespace}/_summary_progress"

    def start(self, payments: DataFrame, updates: DataFrame, holders: DataFrame) -> StreamingQuery:
        later = corrections.LATER
        both = payments.withColumn(later, F.lit(0)).unionByName(updates.withColumn(later, F.lit(1)))

        def handle(batch: DataFrame, batch_id: int) -> None:
            # A batch that is run again sees what it saw the first time, and adds no part twice.
            key, following = batch_key(batch_id), batch_key(batch_id + 1)
            self.store.append(self.lines_table, decisive_lines(batch, holders).withColumn("batch", F.lit(key)), key)
            new = self.store.read_parts(self.lines_table, DECISIVE, before=following).filter(F.col("batch") == key)
            earlier = self.store.read_parts(self.lines_table, DECISIVE, before=key)
            self.store.append(self.movements_table, summed_movements(new, earlier), key)
            self.store.replace(self.summary_table, self._summary(before=following))

        writer = both.writeStream.foreachBatch(handle)
        return writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()

    def _summary(self, before: str | None = None) -> DataFrame:
        parts = self.store.read_parts(self.movements_table, SUMMARY, before=before)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY.fields[len(GROUP):]]
        return parts.groupBy(*GROUP).agg(*sums).filter("payments > 0")

    def table(self) -> DataFrame:
        """The summary as of the last finished batch; empty before the first one."""
        if self.store.current_path(self.summary_table) is None:
            return self._summary()
        return self.store.read(self.summary_table, SUMMARY)


#: The final summary in DuckDB, to follow the clean tables' WITH clause.
DAILY_SUMMARY_DUCKDB = corrections.PAYMENT_LINES_DUCKDB + """
SELECT transaction_date::DATE AS day, transaction_type, channel, COUNT(*)::BIGINT AS payments,
       COUNT(*) FILTER (WHERE transaction_status = 'Success')::BIGINT AS success_payments,
       COUNT(*) FILTER (WHERE transaction_status = 'Failed')::BIGINT AS failed_payments,
       COUNT(*) FILTER (WHERE transaction_status = 'Pending')::BIGINT AS pending_payments,
       coalesce(SUM(amount) FILTER (WHERE transaction_status = 'Success'), 0)::DECIMAL(18,2) AS success_value
FROM corrected GROUP BY ALL
"""
