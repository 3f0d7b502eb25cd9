"""The trie of conversation beginnings: which first turns are shared, by whom, and what reuse saves.

A turn becomes an id of fixed width, a digest followed by the size of its text, and a
conversation the key of its turns' ids in order. Then:

1. Equal keys are merged, with a digest of the conversations that end there.
2. The keys are range-partitioned, so that every beginning lies in neighbouring partitions. Each
   task builds an adaptive radix tree (:mod:`ledgerlens.llm.radix_tree`) of its range. The tree
   branches at any byte; only depths at a turn's end are nodes of the trie.
3. A beginning that continues across the border of a range is met by several tasks. Each tree
   also holds the neighbours' nearest keys, without weight, which shows these nodes and which
   task counts what they share. Their figures add up; all other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.radix_tree import Node, RadixTree
from ledgerlens.llm.staging import staged

#: Bytes of a turn id; the last four are the size of the turn's text.
ID_BYTES, SIZE_BYTES = 16, 4
#: Key bytes that one task builds a tree of.
RANGE_BYTES = 16 << 20
NOBODY = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,"
        " ends_sha256 string, node string, parent string")


def _turn_id(role, text):
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    return F.unhex(F.concat(F.left(F.md5(said.cast("binary")), F.lit(2 * (ID_BYTES - SIZE_BYTES))), size))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one key per conversation; a null turn id adds nothing."""
    now, key, met = None, bytearray(), False
    for batch in batches:
        ids, keys = [], []
        for conv_id, turn_id in zip(batch.column("conv_id").to_pylist(), batch.column("turn_id").to_pylist()):
            if not met or conv_id != now:
                if met:
                    ids.append(now)
                    keys.append(bytes(key))
                now, key, met = conv_id, bytearray(), True
            key += turn_id or b""
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["conv_id", "key"])
    if met:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([bytes(key)], pa.binary())], ["conv_id", "key"])


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted keys to one row per different key, with its conversations' digest."""
    columns = {"key": pa.binary(), "conv_id": pa.int64(), "n_ends": pa.int64(), "ends_sha256": pa.string()}
    now, first, count, digest = None, None, 0, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        values = zip(*done) if done else ((),) * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values())], list(columns))

    for batch in batches:
        done = []
        for conv_id, key in zip(batch.column("conv_id").to_pylist(), batch.column("key").to_pylist()):
            if key != now:
                if count:
                    done.append((now, first, count, digest.hexdigest()))
                now, first, count, digest = key, conv_id, 0, hashlib.sha256()
            first = conv_id if first is None else first
            digest.update(f"{',' if count else ''}{'' if conv_id is None else conv_id}".encode())
            count += 1
        yield rows(done)
    if count:
        yield rows([(now, first, count, digest.hexdigest())])


@dataclass(slots=True)
class Facts:
    """What a tree node knows of the keys below it. ``tops`` counts the trie's nodes right below."""

    above: Facts | None
    sizes: list[int]
    depth: int
    rest: bytes
    low: int | None = None
    convs: int = 0
    tops: int = 0
    leaves: int = 0
    saved: int = 0
    earlier: bool = False
    later: bool = False
    #: The trie node at or above the end of this run: its smallest conversation, and its name if tasks share it.
    conv_id: int | None = None
    name: str | None = None
    digest: object = None


EARLIER, LATER = "earlier", "later"


def _gather(tree: RadixTree) -> list[tuple[Node, Facts]]:
    """Turn sizes of every run from the top down, then sums from the bottom up."""
    order = []
    for node, above in tree.nodes():
        up = above.facts if above else None
        data = (up.rest if up else b"") + node.path
        whole = len(data) // ID_BYTES
        sizes = [int.from_bytes(data[end - SIZE_BYTES:end]) for end in range(ID_BYTES, len(data) + 1, ID_BYTES)]
        node.facts = Facts(up, sizes, (up.depth if up else 0) + whole, data[whole * ID_BYTES:])
        order.append((node, node.facts))
    for node, facts in reversed(order):
        if node.value == EARLIER:
            facts.earlier = True
        elif node.value == LATER:
            facts.later = True
        elif node.value is not None:
            conv_id, count, _ = node.value
            facts.convs += count
            facts.low = conv_id if facts.low is None or conv_id is not None and conv_id < facts.low else facts.low
            facts.leaves += not node.slots
        up = facts.above
        if up is None:
            continue
        own = not facts.earlier
        up.convs += facts.convs
        up.leaves += facts.leaves
        up.saved += facts.saved + (facts.convs - own) * sum(facts.sizes) if facts.convs else 0
        up.tops += (own if facts.sizes else facts.tops) if facts.convs else 0
        up.earlier |= facts.earlier
        up.later |= facts.later
        if up.low is None or facts.low is not None and facts.low < up.low:
            up.low = facts.low
    return order


def _trie_nodes(table: pa.Table) -> pa.Table:
    """The trie's nodes within one range of keys; ``node`` names those that other ranges share."""
    tree = RadixTree()
    for key, conv_id, count, ends, border in zip(*(table.column(c).to_pylist() for c in ("key", "conv_id", "n_ends", "ends_sha256", "border"))):
        tree.insert(key, border or (conv_id, count, ends))
    out = []
    for node, facts in _gather(tree):
        if not facts.convs:
            continue
        up, shared, own = facts.above, facts.earlier or facts.later, not facts.earlier
        ends = node.value[2] if isinstance(node.value, tuple) else None
        if up is None:
            facts.conv_id, facts.digest = facts.low, hashlib.md5()
            facts.name = facts.digest.hexdigest() if shared else None
            out.append((facts.low, 0, None, facts.convs, facts.tops, facts.leaves, facts.saved, ends, facts.name, None))
            continue
        parent, name = up.conv_id, up.name
        if shared:
            facts.digest = up.digest.copy()
        data, start = node.path, 0
        left = facts.saved + (facts.convs - own) * sum(facts.sizes)
        for i, size in enumerate(facts.sizes, 1):
            last, above_name = i == len(facts.sizes), name
            name = None
            if shared:
                end = i * ID_BYTES - len(up.rest)
                facts.digest.update(data[start:end])
                start, name = end, facts.digest.hexdigest()
            out.append((facts.low, facts.depth - len(facts.sizes) + i, None if above_name else parent, facts.convs,
                        facts.tops if last else int(own), facts.leaves, left, ends if last else None, name, above_name))
            left -= (facts.convs - own) * size
            parent = facts.low
        if shared:
            facts.digest.update(data[start:])
        facts.conv_id, facts.name = parent, name
    types = [pa.int64()] * 7 + [pa.string()] * 3
    values = zip(*out) if out else ((),) * len(types)
    return pa.table([pa.array(v, t) for v, t in zip(values, types)], names=[c.split()[0] for c in NODE.split(", ")])


def conversation_keys(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key`` of every conversation; see :func:`prefix_trie`."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), _turn_id(role, text).alias("turn_id"))
    if members is not None:
        nothing = [F.lit(None).cast(ids.schema[c].dataType).alias(c) for c in ("turn", "role", "turn_id")]
        ids = ids.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id"), *nothing))
    ordered = ids.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "turn_id")
    return ordered.select("conv_id", "turn_id").mapInArrow(_join_ids, "conv_id long, key binary")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every different beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the conversations whose first ``depth`` turns agree in role and text; the
    root has depth 0. ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node
    above; ``n_convs`` counts them, ``n_children`` and ``n_leaves`` the nodes right below and the
    childless ones in the subtree. ``saved_tokens`` is the text, in bytes, that need not be
    processed again if every node of the subtree is processed once. ``ends_sha256`` is a digest
    of the conversations that end at the node.

    ``members`` (``conv_id``) lists conversations that count even without turns. Turns without a
    number come first; turns with one number go by role, then by a digest of their text. A null
    role or text counts as empty; rows with null ids form one conversation, whose id is never
    the smallest; repeated rows are repeated turns; other columns are ignored; an empty table
    gives an empty result.
    """
    keys = conversation_keys(turns, members).withColumn("same", F.xxhash64("key"))
    merged = (keys.repartition("same").sortWithinPartitions("same", "key", "conv_id").select("conv_id", "key")
              .mapInArrow(_merge_equal, "key binary, conv_id long, n_ends long, ends_sha256 string"))
    sequences = staged(merged)
    size = sequences.agg(F.sum(F.octet_length("key").cast("long"))).first()[0] or 0
    ranges = staged(sequences.repartitionByRange(size // RANGE_BYTES + 1, "key").withColumn("part", F.spark_partition_id()))

    in_order = Window.orderBy("part")
    ends = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    near = ends.select("part", F.lag("last").over(in_order).alias(EARLIER), F.lead("first").over(in_order).alias(LATER))
    near = near.unpivot("part", [EARLIER, LATER], "border", "key")
    full = ranges.withColumn("border", F.lit(None).cast("string")).unionByName(near.where("key is not null"), allowMissingColumns=True)
    nodes = staged(full.groupBy("part").applyInArrow(_trie_nodes, NODE))

    shared = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent"))
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = (nodes.where("node is null and parent is not null").unionByName(shared).join(names, "parent", "left")
             .withColumn("parent_conv_id", F.col("above")))
    result = nodes.where("node is null and parent is null").unionByName(below.select(nodes.columns))
    return result.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))).drop("node", "parent")
