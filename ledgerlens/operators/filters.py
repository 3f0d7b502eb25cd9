"""One dashboard selection: optional day range and in-lists, applied to both clean tables.

``FilterSpec`` is the interactive counterpart of a saved view. Every predicate is a
plain column expression (literal in-lists and bounds), so Catalyst pushes them into
the Parquet scan of stored tables; the city list narrows the holders and, through a
semi join on the holder keys, the payments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no time zone is involved."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class FilterSpec:
    """Optional filters; a None or empty list imposes no condition.

    Each bound of the day range holds by itself: payments from start 00:00:00 and up to
    end 23:59:59 are in.
    """

    start_date: dt.date | None = None
    end_date: dt.date | None = None
    cities: tuple[str, ...] | None = None
    branches: tuple[str, ...] | None = None
    txn_types: tuple[str, ...] | None = None
    statuses: tuple[str, ...] | None = None
    channels: tuple[str, ...] | None = None

    def payment_predicate(self) -> Column:
        cond = F.lit(True)
        ts = F.col("transaction_date")
        if self.start_date is not None:
            cond = cond & (ts >= _ntz(dt.datetime.combine(self.start_date, dt.time())))
        if self.end_date is not None:
            cond = cond & (ts <= _ntz(dt.datetime.combine(self.end_date, dt.time(23, 59, 59))))
        for values, column in ((self.branches, "branch"), (self.txn_types, "transaction_type"),
                               (self.statuses, "transaction_status"), (self.channels, "channel")):
            if values:
                cond = cond & F.col(column).isin(*values)
        return cond

    def apply(self, holders: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(holders in scope, payments in scope). Only the city list narrows holders."""
        scoped_holders = holders.filter(F.col("city").isin(*self.cities)) if self.cities else holders
        scoped_payments = payments.filter(self.payment_predicate())
        if self.cities:
            scoped_payments = scoped_payments.join(scoped_holders.select("customer_id"), "customer_id", "left_semi")
        return scoped_holders, scoped_payments
