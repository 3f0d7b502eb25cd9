"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. For
tables whose size grows with the data (holders, paying customers) positions are
computed the distributed way instead:

1. range-partition and sort by the ordering (``repartitionByRange`` samples the
   keys, so partitions are balanced and ordered: partition i holds only keys
   before those of partition i+1);
2. number rows inside each partition (``monotonically_increasing_id`` encodes the
   partition index in its upper bits and the row index in its lower 33 bits);
3. store these numbered rows, so that every later step sees one and the same split;
4. count rows per partition (one small row per partition), turn the counts into
   start offsets, and add them back with a broadcast join of that tiny table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position column following ``order`` (which must be a total order)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftrightunsigned("_mid", _ROW_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row"),
    )
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row") + 1)
        .drop("_mid", "_part", "_row", "_offset")
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys``: one column per name in ``percents``.

    A quantile is the smallest value that at least so many percent of the group's values don't
    exceed. Groups may be of any size: the values are ranked over all partitions, and only the
    wanted ranks are looked up. Null values are left out, and so are groups without others.
    """
    ranked = with_global_position(df.filter(F.col(value).isNotNull()).select(*keys, value), [F.asc(c) for c in (*keys, value)])
    groups = ranked.groupBy(*keys).agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    wanted = groups.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("quantile"), (F.col("first") + F.ceil(F.col("n") * percent / 100) - 1).alias("position"))
        for name, percent in percents.items()])).alias("wanted")).select("wanted.*")
    found = ranked.join(wanted, "position")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("quantile") == name, F.col(value))).alias(name) for name in percents])


def with_following(df: DataFrame, key: str, order: list[str], name: str = "following",
                   partitions: int | None = None) -> DataFrame:
    """Add the next row of the same ``key`` in ``order`` as a struct; null for the last one.

    A key may own any share of the rows: they are cut into ranges of (key, order), each range is
    numbered by itself, and its last row takes the first row of the next range.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    place = [key, *order]
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(n, *place).withColumn("_range", F.spark_partition_id()).checkpoint()
    row = F.struct(*df.columns)
    heads = ranges.groupBy("_range").agg(F.min_by(row, F.struct(*place)).alias("_head"))
    after = heads.select("_range", F.lead("_head").over(Window.orderBy("_range")).alias("_after"))
    inside = F.lead(row).over(Window.partitionBy("_range").orderBy(*place))
    # One row per range, however many rows there are.
    led = ranges.withColumn(name, inside).join(F.broadcast(after), "_range").withColumn(name, F.coalesce(name, "_after"))
    return led.withColumn(name, F.when(F.col(f"{name}.{key}") == F.col(key), F.col(name))).drop("_range", "_after")
