"""Alerts for pending payments that have not settled in time, raised while payments stream in.

Payments and their later lines arrive as two streams, each in order of ``received_at``. Stream
time is how far both have come, so a payment is judged when its deadline has passed in both.
When a run has read all that has landed, nothing older can arrive, and the later of the two
streams sets the time.

As in the other streaming jobs, every output is a part keyed by its micro-batch, so a replayed
batch adds nothing twice. A batch judges the lines of all batches so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import corrections
from ..sources import TableStore
from .payments import batch_key, ntz_literal

LINES = corrections.LINES
PROGRESS = T.StructType([T.StructField(corrections.LATER, T.IntegerType()), T.StructField("latest", T.TimestampNTZType())])
ALERTS = T.StructType([*[LINES[c] for c in ("transaction_id", "customer_id", "transaction_type", "channel", "amount")],
                       T.StructField("pending_since", T.TimestampNTZType())])


def overdue_settlements(lines: DataFrame, now, deadline_hours: int = 72) -> DataFrame:
    """Pending payments received more than ``deadline_hours`` before ``now`` that did not settle within them."""
    deadline = F.col("received_at") + F.make_dt_interval(hours=F.lit(deadline_hours))
    late = F.isnull("delay_hours") | (F.col("delay_hours") > deadline_hours)
    overdue = corrections.settlements(lines).filter((deadline < ntz_literal(now)) & late)
    return overdue.withColumn("pending_since", F.col("received_at")).select(*ALERTS.names)


class OverdueSettlements:
    """Raises every overdue payment once."""

    def __init__(self, st: TableStore, namespace: str, deadline_hours: int = 72):
        self.store = st
        self.deadline_hours = deadline_hours
        self.lines_table = f"{namespace}/lines"
        self.progress_table = f"{namespace}/progress"
        self.alerts_table = f"{namespace}/alerts"
        self.checkpoint = f"{st.root}/{namespace}/_checkpoint"

    def _raise_alerts(self, key: str, upto: str, both: bool) -> None:
        """Alerts due at the time that the batches before ``upto`` reached, as the part ``key``."""
        progress = self.store.read_parts(self.progress_table, PROGRESS, before=upto).groupBy(corrections.LATER).agg(F.max("latest").alias("latest"))
        times = [r.latest for r in progress.collect()]
        if not times or both and len(times) < 2:
            return
        lines = self.store.read_parts(self.lines_table, LINES, before=upto)
        due = overdue_settlements(lines, min(times) if both else max(times), self.deadline_hours)
        raised = self.store.read_parts(self.alerts_table, ALERTS, before=key).select("transaction_id")
        self.store.append(self.alerts_table, due.join(raised, "transaction_id", "left_anti"), key)

    def start(self, payments: DataFrame, updates: DataFrame, holders: DataFrame) -> StreamingQuery:
        later = F.col(corrections.LATER)

        def handle(batch: DataFrame, batch_id: int) -> None:
            key = batch_key(batch_id)
            parts = [batch.filter(later == i).drop(corrections.LATER) for i in (0, 1)]
            self.store.append(self.lines_table, corrections.payment_lines(*parts, holders), key)
            self.store.append(self.progress_table, batch.groupBy(later).agg(F.max("received_at").alias("latest")), key)
            self._raise_alerts(key, batch_key(batch_id + 1), both=True)

        both = payments.withColumn(corrections.LATER, F.lit(0)).unionByName(updates.withColumn(corrections.LATER, F.lit(1)))
        return both.writeStream.foreachBatch(handle).option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()

    def run(self, payments: DataFrame, updates: DataFrame, holders: DataFrame) -> None:
        """Read everything that has landed."""
        self.start(payments, updates, holders).awaitTermination()
        done = self.store.committed_batches(self.progress_table)
        if done:
            # Sorts behind the last batch and before the next one.
            end = max(done) + "+"
            self._raise_alerts(end, end, both=False)

    def alerts(self) -> DataFrame:
        return self.store.read_parts(self.alerts_table, ALERTS)
