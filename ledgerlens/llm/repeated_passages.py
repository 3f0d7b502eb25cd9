"""Exact removal of passages that occur more than once anywhere in the corpus.

Every window of a passage's length has an anchor: its byte run with the least hash. Equal
windows have equal anchors, so only texts around the same anchor need comparing:

1. Neighbouring windows with one anchor form a chunk. Chunks are counted by their content;
   a chunk that occurs twice is a repeat as a whole, which settles copies of any number.
2. Chunks that differ around one anchor are lined up at it and ordered column by column
   (:mod:`ledgerlens.llm.suffix_columns`); windows with a long enough common prefix repeat.
   The windows of anchors with very many different chunks are counted one by one instead,
   which spreads a frequent anchor over all tasks.
3. The spans found are joined back to the texts and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import gram_hash, prefix_hash, span_hash
from ledgerlens.llm.staging import other_columns_aside, read_table, staged
from ledgerlens.llm.suffix_columns import GAP, shared_starts

#: Bytes of the shortest passage that is found, unless the caller sets another length.
PASSAGE = 400
#: Bytes of an anchor.
GRAM = 64
#: Bytes from which on texts are hashed together; short texts one by one would take far longer.
HASHED_AT_ONCE = 1 << 18
#: Chunks that a task cuts out at a time, of one text or of several; less than twice as many come in one table.
CUT_AT_ONCE = 4096
#: Different chunks that are ordered together; an anchor with more is counted window by window.
BLOCK_CHUNKS = 8192

CHUNK = "text_id long, start long, size int, lead int, anchor long, content long"
BODY = "text_id long, start long, lead int, anchor long, content long, variants long, body binary"
SPAN = "text_id long, first long, last long"


def _anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """Position of the least of each ``reach`` grams in a row, the leftmost of equal ones."""
    n = len(grams)
    ranked = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranked[:n] = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    blocks = ranked.reshape(-1, reach)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(after[:n - reach + 1], upto[reach - 1:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _chunk_table(text_ids: list[int], bodies: list[bytes], passage: int) -> pd.DataFrame:
    """The chunks of several texts, which are hashed as one; no chunk crosses from a text to the next."""
    size = np.array([len(body) for body in bodies])
    begin = np.cumsum(size) - size
    prefix = prefix_hash(np.frombuffer(b"".join(bodies), dtype=np.uint8))
    grams = gram_hash(prefix, GRAM)
    anchor = _anchors(grams, passage - GRAM + 1)
    text = np.repeat(np.arange(len(bodies)), size)[:len(anchor)]
    last = begin + size - passage
    opens = np.append(True, anchor[1:] != anchor[:-1])
    opens[begin] = True
    start = np.flatnonzero(opens & (np.arange(len(anchor)) <= last[text]))
    text = text[start]
    end = np.minimum(np.append(start[1:], len(anchor)) - 1, last[text]) + passage
    return pd.DataFrame({"text_id": np.array(text_ids)[text], "start": start - begin[text], "size": end - start, "lead": anchor[start] - start,
                         "anchor": grams[anchor[start]].view(np.int64), "content": span_hash(prefix, start, end).view(np.int64)})


def _chunks(frames: Iterator[pd.DataFrame], passage: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        text_ids, bodies, held = [], [], 0
        for text_id, body in zip(frame["text_id"].tolist(), frame["body"]):
            if body is None or len(body) < passage:
                continue
            text_ids.append(text_id)
            bodies.append(body)
            held += len(body)
            if held >= HASHED_AT_ONCE:
                yield _chunk_table(text_ids, bodies, passage)
                text_ids, bodies, held = [], [], 0
        if bodies:
            yield _chunk_table(text_ids, bodies, passage)


def _cut_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted chunks of each text, one row each; the chunks of many short texts come in one table."""
    columns = ("start", "lead", "anchor", "content", "variants")

    def table() -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("text_id", *columns), map(np.concatenate, zip(*parts))))).assign(body=bodies)

    for frame in frames:
        parts, bodies = [], []
        for row in frame.itertuples(index=False):
            for i in range(0, len(row.start), CUT_AT_ONCE):
                part = [getattr(row, c)[i:i + CUT_AT_ONCE] for c in columns]
                parts.append((np.full(len(part[0]), row.text_id), *part))
                bodies += [row.body[s:s + n] for s, n in zip(part[0].tolist(), row.size[i:i + CUT_AT_ONCE].tolist())]
                if len(bodies) >= CUT_AT_ONCE:
                    yield table()
                    parts, bodies = [], []
        if parts:
            yield table()


def _spans(text_id: np.ndarray, start: np.ndarray, repeats: np.ndarray, passage: int) -> pd.DataFrame:
    """Spans of the marked windows; ``repeats[i, k]`` marks the window ``k`` bytes after ``start[i]``."""
    edge = np.diff(np.pad(repeats, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1
    return pd.DataFrame({"text_id": text_id[row], "first": start[row] + first, "last": start[row] + last + passage})


def _order_bucket(frame: pd.DataFrame, passage: int) -> pd.DataFrame:
    """Repeated windows among chunks that share anchors."""
    rows = np.full((len(frame), 2 * passage - GRAM), GAP, dtype=np.uint8)
    shift = passage - GRAM - frame["lead"].to_numpy()
    for row, at, body in zip(rows, shift, frame["body"]):
        row[at:at + len(body)] = np.frombuffer(body, dtype=np.uint8)
    marks = shared_starts(np.ascontiguousarray(rows.T), passage).T
    return _spans(frame["text_id"].to_numpy(), frame["start"].to_numpy() - shift, marks, passage)


def _windows(frames: Iterator[pd.DataFrame], passage: int) -> Iterator[pd.DataFrame]:
    """Every window of a chunk: its place from the anchor, and a hash of its content."""
    for frame in frames:
        for i in range(0, len(frame), 1000):
            parts = []
            for row in frame.iloc[i:i + 1000].itertuples(index=False):
                grams = gram_hash(prefix_hash(np.frombuffer(row.body, dtype=np.uint8)), passage)
                at = np.arange(len(grams))
                parts.append((np.full(len(at), row.text_id), row.start + at, row.lead - at, grams.view(np.int64)))
            yield pd.DataFrame(dict(zip(("text_id", "first", "place", "window"), map(np.concatenate, zip(*parts)))))


def repeated_spans(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Byte spans of ``texts`` (``text_id, body``) that lie in a repeated passage of ``passage`` bytes.

    Rows with one ``text_id`` are copies of one text. The spans may overlap, and a span may be listed once per copy.
    """
    chunks = staged(texts.mapInPandas(lambda frames: _chunks(frames, passage), CHUNK))
    # Any place of a content will do. All its columns are of one row, since each is the first that the group meets.
    place = ("text_id", "start", "size", "lead")
    variants = staged(chunks.groupBy("anchor", "content").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in place]))
    whole = (chunks.join(variants.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("text_id", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last")))

    contested = (variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("copies").alias("fewest"))
                 .where("variants > 1 and fewest = 1").select("anchor", "variants"))
    places = ("start", "size", "lead", "anchor", "content", "variants")
    wanted = (variants.join(contested, "anchor").select("text_id", F.struct(*places).alias("chunk"))
              .groupBy("text_id").agg(F.collect_list("chunk").alias("chunks")).select("text_id", *[F.col(f"chunks.{c}").alias(c) for c in places]))
    # Every text meets its own chunks once, and of equal texts one is enough.
    bodies = staged(texts.join(wanted, "text_id").dropDuplicates(["text_id"]).mapInPandas(_cut_chunks, BODY))
    few = bodies.where(F.col("variants") <= BLOCK_CHUNKS)
    buckets = F.pmod(F.xxhash64("anchor"), F.lit(few.count() // BLOCK_CHUNKS + 1))
    ordered = few.withColumn("bucket", buckets).groupBy("bucket").applyInPandas(lambda frame: _order_bucket(frame, passage), SPAN)
    windows = bodies.where(F.col("variants") > BLOCK_CHUNKS).mapInPandas(
        lambda frames: _windows(frames, passage), "text_id long, first long, place int, window long")
    again = windows.groupBy("place", "window").agg(F.count("*").alias("n")).where("n > 1")
    counted = windows.join(again, ["place", "window"]).select("text_id", "first", (F.col("first") + passage).alias("last"))
    return whole.unionByName(ordered).unionByName(counted)


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        kept, removed, runs = [], [], []
        for body, spans in zip(frame["body"], frame["spans"]):
            spans = _merged(spans if spans is not None else ())
            at, parts = 0, []
            for first, last in spans:
                parts.append(body[at:first])
                at = last
            kept.append(b"".join((*parts, body[at:])))
            removed.append(len(body) - len(kept[-1]))
            runs.append(len(spans))
        yield frame.drop(columns=["body", "spans"]).assign(kept=kept, n_removed=removed, n_spans=runs)


@other_columns_aside("text", added=("kept", "n_bytes", "n_removed", "n_spans"))
def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Cut every byte of ``text`` that lies in a run of ``passage`` bytes (64 at least) found elsewhere too.

    Texts are compared as UTF-8 bytes, across and within documents, as they were before any
    cut; each place of a repeated passage is cut, overlapping places as well. Returns the
    columns of ``docs`` but ``text``, and ``kept`` (the remaining bytes), ``n_bytes`` (before the
    cut), ``n_removed`` and ``n_spans``, which replace columns with their names. A null text
    counts as empty; repeated rows of that length lose all their text; an empty table gives an
    empty result.
    """
    others = F.struct(F.lit(0).alias("row"), *[c for c in docs.columns if c != "text"])
    texts = docs.select(others.alias("others"), F.coalesce("text", F.lit("")).cast("binary").alias("body"), F.xxhash64("text").alias("text_id"))
    spans = repeated_spans(texts.select("text_id", "body"), passage)
    spans = spans.distinct().groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = texts.join(spans, "text_id", "left").select("others.*", F.octet_length("body").cast("long").alias("n_bytes"), "body", "spans")
    schema = joined.drop("body", "spans").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInPandas(_remove, schema)


def _as_text(kept: str):
    """Bytes as text; a character that was cut apart becomes U+FFFD."""
    return F.make_valid_utf8(F.col(kept).cast("string"))


@other_columns_aside("text")
def cut_texts(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``."""
    return remove_repeated_passages(docs, passage).withColumn("text", _as_text("kept"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, what stays, and a digest of it."""
    cut = remove_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), _as_text("kept").alias("text"))
