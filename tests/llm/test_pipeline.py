"""The training-data pipeline, and operators on tables whose own columns have the operators' names."""

from __future__ import annotations

import os
import string

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import language_id, quality_rules, repeated_passages, url_filter

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    extra = {c: F.concat(F.lit(f"{c} "), F.col("doc_id")) for c in ("kept", "row", "body", "turns", "ratios", "spans", "size", "virtual_time")}
    docs = docs.withColumns(extra)
    rows = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, FOLDER))
        assert docs.columns[-len(extra):] == list(extra), name
        rows.append(docs.count())
        assert docs.where(F.col("turns") != F.concat(F.lit("turns "), F.col("doc_id"))).isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER)
    assert rows[0] > rows[1] == rows[2] > 0 and packed.select("doc_id").distinct().count() <= rows[3]


def test_added_columns_replace_those_of_their_name(spark):
    rows = [(1, "some words here.", "http://example.org/en/a", "old", "old", "old")]
    table = spark.createDataFrame(rows, "doc_id long, text string, url string, kept string, host string, score string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (quality_rules.quality_verdicts(table, labels), repeated_passages.remove_repeated_passages(table),
                   url_filter.filter_urls(table), language_id.identify_languages(table, {}, model)):
        assert len(result.columns) == len(set(result.columns))
        assert result.first().asDict()["doc_id"] == 1


def test_long_texts_that_are_nearly_equal(spark):
    draw = np.random.default_rng(5)
    text = "".join(draw.choice(list(string.ascii_lowercase + " "), 5_000_000))
    edits = [0, 70_000, 70_300, 2_000_000, 2_000_400, 4_999_000]
    other = list(text)
    for at in edits:
        other[at] = "#"
    docs = spark.createDataFrame([(1, text), (2, "".join(other))], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_passages.remove_repeated_passages(docs).drop("kept").collect()}
    # The edited places stay, and with them a run of 299 or 399 bytes between two of them.
    assert got == dict.fromkeys((1, 2), (len(text) - len(edits) - 299 - 399, 4))
