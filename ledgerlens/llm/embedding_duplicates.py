"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Near vectors lie near each other on most random lines. For each line the vectors are sorted,
and every vector collides with those in a window around it. Pairs with enough collisions are
verified by their exact cosine. Window and count are calibrated so that a pair at the lowest
linked cosine is missed with probability below ``MISSED``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import read_table, staged

MIN_COSINE = 0.93
LINES = 48
#: Half width of a window, in standard deviations of a barely linked pair's distance on a line.
WINDOW = 1.5
MISSED = 1e-4
BLOCK_VECTORS = 2048


def needed_collisions() -> int:
    """Largest count that a barely linked pair reaches with probability 1 - ``MISSED``."""
    hit, below = math.erf(WINDOW / math.sqrt(2)), 0.0
    for count in range(LINES + 1):
        below += math.comb(LINES, count) * hit**count * (1 - hit)**(LINES - count)
        if below > MISSED:
            return count
    return LINES


def _near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of unit vectors from ``a`` and ``b`` whose cosine is high enough."""
    dimensions = a.shape[1]
    lines = np.random.default_rng(11).standard_normal((dimensions, LINES))
    width = WINDOW * math.sqrt(2 - 2 * MIN_COSINE)
    hits = np.zeros((len(a), len(b)), dtype=np.uint8)
    for x, y in zip((a @ lines).T, (b @ lines).T):
        order = np.argsort(y)
        first, last = np.searchsorted(y[order], x - width), np.searchsorted(y[order], x + width, side="right")
        for row, i, j in zip(hits, first.tolist(), last.tolist()):
            row[order[i:j]] += 1
    i, j = np.nonzero(hits >= needed_collisions())
    cosine = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[cosine >= MIN_COSINE], j[cosine >= MIN_COSINE]


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Links of one pair of blocks: direct links per vector, and one neighbour to hang it on."""
    vectors = np.stack(frame["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    node, copies, block = (frame[c].to_numpy() for c in ("node", "copies", "block"))
    left = np.flatnonzero(block == frame["low"].iloc[0])
    right = np.flatnonzero(block == frame["high"].iloc[0])
    i, j = _near(vectors[left], vectors[right])
    i, j = left[i], right[j]
    if frame["low"].iloc[0] != frame["high"].iloc[0]:
        i, j = np.append(i, j), np.append(j, i)
    i, j = i[i != j], j[i != j]
    links = np.bincount(i, copies[j], len(frame)).astype("int64")
    parent = np.arange(len(frame))
    while len(i):  # spread the smallest position through this block's links
        before = parent.copy()
        np.minimum.at(parent, i, parent[j])
        parent = parent[parent]
        if (parent == before).all():
            break
    return pd.DataFrame({"node": node, "links": links, "other": node[parent]})[links > 0]


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id, embedding, label``) with equal labels and near directions.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept`` (it is its own component's id). Rows with a null label,
    and vectors that are null, zero or hold null or non-finite numbers, link with nothing.
    Equal vectors are compared once. Vectors of different length have nothing in common. Other
    columns are ignored; an empty table gives an empty result.

    Each label's vectors are dealt into blocks, and every pair of blocks is one group, so the
    work of a label grows with the square of its different vectors.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    key = F.when(F.col("label").isNotNull() & sound, F.xxhash64("label", "embedding"))
    rows = staged(vectors.select("vec_id", "label", "embedding", key.alias("node")))
    distinct = (rows.where("node is not null").groupBy("node")
                .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
                .withColumn("size", F.size("embedding")))
    distinct = staged(distinct)
    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    placed = distinct.join(sizes, ["label", "size"]).withColumn("block", F.pmod("node", F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = placed.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = staged(pairs.select("label", "size", "low", "high", "block", "node", "copies", "embedding")
                   .groupBy("label", "size", "low", "high").applyInPandas(_compare, "node long, links long, other long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (rows.where("node is not null").groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
             .join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = known.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(by_node, "node", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                     F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
