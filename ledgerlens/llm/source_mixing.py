"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and queue one after another, again and
again up to the repeat limit. A document's virtual time is the number of words its source
has put out by then, divided by the source's target. Taking all queues in the order of
virtual time, until the total budget is spent, brings every source near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import other_columns_aside, read_table, staged

MAX_REPEATS = 3
WEIGHT_CYCLE = (1.0, 2.0, 3.0)
#: Ranges into which a queue is cut for its running totals.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Share the total size among the sources by weight.

    No target exceeds ``max_repeats`` times its source's size; what is above goes to the
    others by weight, until none is above.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        per_weight = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * per_weight >= max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else weights[s] * per_weight
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def _running_total(df: DataFrame, keys: list[str], position: Column, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same keys.

    ``position`` (0 to 1) grows with ``order`` and cuts each key's rows into ranges, so that
    no task needs more than one range of one key.
    """
    df = df.withColumn("range", F.least(F.floor(position * RANGES), F.lit(RANGES - 1)))
    group = [*keys, "range"]
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*group).agg(F.sum(value).alias("sum")).select(*group, F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(starts, group).withColumn("before", F.col("start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("range", "start"))


def queue_documents(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """Size, target and turns of every document in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. ``weights``
    gives a weight by source name (None for a missing source); by default the sources in
    order of their names, a missing one last, weigh 1, 2, 3, 1, 2, 3 and so on. Returns
    ``doc_id, source, size, source_size, target`` and ``turns``, the virtual times at which half
    of each taken copy is through. Null and wordless texts have size 0 and are
    not taken. The order depends on ids and sizes alone, so another run takes the same
    words; repeated rows queue one by one. An empty table gives an empty result.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("shuffle")))
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i, s in enumerate(names)}
    targets = source_targets(sizes, weights)
    table = docs.sparkSession.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(names)],
                                              "queue int, name string, source_size long, target double")
    queued = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    position = F.shiftrightunsigned("shuffle", 12) / float(1 << 52)
    queued = staged(_running_total(queued, ["queue"], position, ["shuffle", "doc_id", "size"], "size"))

    def virtual_time(turn: Column) -> Column:
        return (turn * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("target")

    turns = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    copies = (queued.where("size > 0 and target > 0").select("size", F.explode(F.transform(turns, virtual_time)).alias("time"))
              .where("time <= 2"))
    spent = _running_total(copies, [], F.col("time") / 2, ["time", "size"], "size")
    last = spent.where(F.col("before") + F.col("size") / 2 <= float(sum(sizes.values()))).agg(F.max("time")).first()[0]
    taken = F.filter(F.transform(turns, virtual_time), lambda time: time <= F.lit(last or 0.0))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when((F.col("size") > 0) & (F.col("target") > 0), taken).otherwise(F.array()).alias("turns"))


@other_columns_aside("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """The mixed rows of ``docs`` in mixing order: each document as often as the mix takes it.

    Documents that are not taken are left out. Repeated rows with one id are taken alike.
    """
    turns = (queue_documents(docs, weights).where("size(turns) > 0").groupBy(F.col("doc_id").alias("mixed_id"))
             .agg(F.max("turns").alias("turns")))
    mixed = docs.join(turns, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return mixed.withColumn("virtual_time", F.explode("turns")).orderBy("virtual_time", "doc_id").select(*docs.columns)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    queued = queue_documents(read_table(spark, source_dir, "documents"))
    return queued.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("turns")).alias("taken"), "source", "turns")
