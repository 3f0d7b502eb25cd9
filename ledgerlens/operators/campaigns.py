"""Choice of holders for campaigns, with control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dashboard import is_success
from .ordering import with_global_position

QUIET_SEGMENTS = ("Inactive", "Low Activity")


def with_controls(df: DataFrame, strata: list[str], key: str, percent: int = 10, seed: int = 1) -> DataFrame:
    """Add ``control``: true for exactly ``percent`` of the rows of each stratum, rounded half up.

    The rows are drawn by a hash of ``key`` and ``seed``, so the same seed gives the same groups
    in any order of the rows. They are ranked over all partitions: a stratum may have any size.
    """
    drawn = df.withColumn("_draw", F.xxhash64(F.lit(seed), key))
    ranked = with_global_position(drawn, [F.asc(c) for c in (*strata, "_draw", key)], "_position")
    # One row per stratum; a null is a value of its own.
    sizes = ranked.groupBy(F.struct(*strata).alias("_stratum")).agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_size"))
    held_back = F.floor((F.col("_size") * percent + 50) / 100)
    joined = ranked.join(sizes, F.struct(*strata) == F.col("_stratum"))
    return joined.select(*df.columns, (F.col("_position") - F.col("_first") < held_back).alias("control"))


def reengagement_campaign(segments: DataFrame, payments: DataFrame, seed: int = 1) -> DataFrame:
    """Quiet holders, whether a first UPI payment can be offered to them, and the control group."""
    upi = payments.filter(is_success() & (F.col("transaction_type") == "UPI")).select("customer_id").distinct()
    quiet = segments.filter(F.col("segment").isin(*QUIET_SEGMENTS)).select("customer_id", "segment", "city")
    offered = quiet.join(upi.withColumn("paid", F.lit(True)), "customer_id", "left").withColumn("first_upi", F.isnull("paid")).drop("paid")
    return with_controls(offered, ["segment", "city", "first_upi"], "customer_id", seed=seed)
