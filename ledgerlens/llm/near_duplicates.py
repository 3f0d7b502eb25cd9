"""Near-duplicate documents: Jaccard join of word shingles by signature trees.

1. Documents with equal shingle sets collapse to one set, so exact copies cost one row.
2. Sets that agree on a band of minimum hashes share a family. A linked pair misses all
   bands with probability below 3e-7 at the smallest allowed similarity, less above it.
3. Each family's sets are joined by signature trees. A family above the block size is
   dealt into blocks that all hold the same few pilot sets; what the pilots leave
   unconnected is then compared with every block, so no link is lost to the split.
4. The links' connected components are mapped back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.hashing import mixed, word_shingles
from ledgerlens.llm.signature_tree import join_block
from ledgerlens.llm.staging import other_columns_aside, read_table, staged

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 64, 7
BLOCK_SETS = 1024
PILOTS = 16

_FACTORS = np.random.default_rng(7).integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of minimum hashes."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(folded), 256):
        np.minimum(low, (folded[i:i + 256, None] * _FACTORS).min(axis=0), out=low)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in low.reshape(BANDS, BAND_ROWS).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [word_shingles(t, SHINGLE_WORDS) for t in frame["body"]]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"].astype("Int64"), "text_id": frame["text_id"], "n_shingles": [len(s) for s in found],
            "set_id": pd.array([_set_id(s) if len(s) else None for s in found], dtype="Int64"),
            "bands": [_band_keys(s) if len(s) else None for s in found]})


def _tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"set_id": frame["set_id"], "family": frame["family"],
                            "tokens": [word_shingles(t, SHINGLE_WORDS).tobytes() for t in frame["body"]]})


def _join_bucket(frame: pd.DataFrame) -> pd.DataFrame:
    """Links within each block of one bucket of blocks."""
    a, b = [], []
    for _, block in frame.groupby(["family", "block", "guests"], sort=False):
        ids = block["set_id"].tolist()
        sets = [np.frombuffer(t, dtype=np.uint64) for t in block["tokens"]]
        for i, j in join_block(sets, block["known"].tolist(), PERCENT):
            a.append(ids[i])
            b.append(ids[j])
    return pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})


def _block_links(blocks: DataFrame, rows: int) -> DataFrame:
    """Join every block; small blocks share a group, so that groups stay near the block size."""
    bucket = F.pmod(F.xxhash64("family", "block", "guests"), F.lit(rows // BLOCK_SETS + 1))
    return staged(blocks.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(_join_bucket, "a long, b long"))


def _families(sets: DataFrame) -> DataFrame:
    """``set_id, family`` of the sets that share a band with another set."""
    keyed = sets.select("set_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub <> last")
    edges = keyed.join(shared.select("band", "hub"), "band").where("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    return staged(connected_components(edges)).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def _family_links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets of each family (``set_id, family, tokens``)."""
    sizes = sets.groupBy("family").agg(F.count("*").alias("n"))
    placed = sets.join(sizes, "family").withColumns({
        "blocks": F.ceil(F.col("n") / BLOCK_SETS), "guests": F.lit(0), "known": F.col("set_id")})
    home = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    pilot = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n")) < PILOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = placed.withColumn("block", F.explode(F.when(pilot, everywhere).otherwise(F.array(home))))
    links = _block_links(first.drop("n", "blocks"), sets.count())
    split = placed.where(F.col("blocks") > 1).drop("known", "guests")
    if split.isEmpty():
        return links

    known = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("known"))
    split = staged(split.join(known, "set_id", "left").withColumn("known", F.coalesce("known", "set_id")))
    groups = split.groupBy("family", "known").agg(F.count("*").alias("size"))
    main = groups.groupBy("family").agg(F.max_by("known", F.struct("size", "known")).alias("main"),
                                        (F.sum("size") - F.max("size")).alias("rest"))
    split = (split.join(main.where("rest > 0"), "family")
             .withColumn("parts", F.ceil(F.col("rest") / BLOCK_SETS)))
    hosts = split.withColumn("block", home).withColumn("guests", F.explode(F.sequence(F.lit(1).cast("long"), F.col("parts"))))
    guests = (split.where("known <> main").withColumn("guests", F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("parts")) + 1)
              .withColumn("block", F.explode(everywhere)))
    columns = ["family", "block", "guests", "set_id", "known", "tokens"]
    second = hosts.select(columns).unionByName(guests.select(columns))
    return links.unionByName(_block_links(second, second.count()))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents (``doc_id, text``) whose word shingles overlap by 80 % or more.

    Words are runs of non-space characters with A-Z lower-cased; a set holds the distinct
    runs of five words, or the whole sequence of a shorter text. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links), ``text_id`` (a hash of the text) and ``first_text`` (it is the group's first text). Null, empty and wordless texts have no shingles and link with nothing;
    repeated rows and ids are kept as rows; other columns are ignored; an empty table
    gives an empty result. A null ``doc_id`` takes part and counts as the largest id.
    """
    body = docs.select("doc_id", F.col("text").cast("binary").alias("body"), F.xxhash64("text").alias("text_id"))
    described = staged(body.mapInPandas(_describe, "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>"))
    sets = staged(described.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("text_id", "doc_id")).alias("example"), F.first("bands").alias("bands")))
    families = _families(sets)
    wanted = sets.join(families, "set_id").select("set_id", "family", F.col("example.text_id").alias("text_id"), F.col("example.doc_id").alias("example"))
    texts = body.join(wanted, "text_id").where(F.col("doc_id").eqNullSafe(F.col("example")))
    tokens = staged(texts.select("set_id", "family", "body").mapInPandas(_tokens, "set_id long, family long, tokens binary")
                    .dropDuplicates(["set_id"]))
    groups = staged(connected_components(_family_links(tokens))).select(F.col("node").alias("set_id"), F.col("component").alias("node"))
    # The first document of a group: the smallest id, a null one last; rows with one id go by their text.
    labels = (described.where("set_id is not null").groupBy("set_id")
              .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_id")).alias("first"))
              .join(groups, "set_id", "left").withColumn("node", F.coalesce("node", "set_id")))
    first = labels.groupBy("node").agg(F.min("first").alias("first"))
    by_set = labels.select("set_id", "node").join(first, "node").select("set_id", "first")
    return (described.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.isnull("first"), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    "text_id", F.coalesce(F.col("first.text_id") == F.col("text_id"), F.lit(True)).alias("first_text")))


@other_columns_aside("doc_id", "text")
def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    Repeated rows count as one document. Wordless texts have no near duplicates and stay.
    """
    row = F.struct(F.col("doc_id"), F.xxhash64("text"))
    later = near_duplicate_groups(docs).where("not (component_id <=> doc_id and first_text)")
    dropped = later.select(F.struct("doc_id", "text_id").alias("row")).distinct()
    return docs.withColumn("row", row).join(dropped, "row", "left_anti").dropDuplicates(["row"]).drop("row")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
