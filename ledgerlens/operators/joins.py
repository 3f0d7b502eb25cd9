"""Joins against small derived tables, broadcast only after their size is measured.

A table derived from the data (for example the view-to-signature mapping) has no
size statistics before it runs, so the optimizer plans a shuffle join and moves the
large side across the network. Here the small side is first materialised with a
reliable checkpoint (in the session's shared checkpoint folder, which also cuts its
lineage), counted, and broadcast only when the count is within ``max_rows``;
otherwise the regular (shuffle) join is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialised once; wrapped in a broadcast hint when it has at most ``max_rows`` rows."""
    checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def join_holders(payments: DataFrame, holders: DataFrame, how: str = "inner") -> DataFrame:
    """Join payments with a table of one row per holder on ``customer_id``.

    The id's hash is a second join key. With it, Spark can't take the join's partitioning
    over into a later aggregation by holder, so adaptive execution is free to split the
    partition of a holder with very many payments, and the aggregation combines partial
    results instead of whole payments.
    """
    id_hash = F.xxhash64("customer_id")
    hashed = holders.withColumn("id_hash", id_hash)
    return payments.withColumn("id_hash", id_hash).join(hashed, ["customer_id", "id_hash"], how).drop("id_hash")


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as a reliable checkpoint (lineage cut)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
