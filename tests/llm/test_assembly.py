"""Chat format, packing, mixing, embedding links and the URL filter on small rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import chat_format, embedding_duplicates, sequence_packing, source_mixing, url_filter


def test_chat_texts_read_back(spark):
    # Made-up turns whose texts look like control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "user", "a\\<|end|>\n<|next|>"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<<SYS>> \\"), (2, 0, None, "|>")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = chat_format.format_conversations(frame).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    got = {r.conv_id: r for r in back.collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert [tuple(t) for t in got[2].turns] == [("", "|>")]
    assert "</s>" not in got[1].formatted and "[/INST]" not in got[1].formatted


def test_packing_plan_places_every_piece_once():
    draw = np.random.default_rng(1)
    lengths, counts = np.unique(draw.integers(1, 2049, 5000), return_counts=True)
    counts = dict(zip(lengths.tolist(), counts.tolist()))
    used = {n: [] for n in counts}
    runs = sequence_packing.plan_packing(counts)
    for run in runs:
        assert sum(n for n, _ in run.slots) == sequence_packing.CAPACITY - run.room <= sequence_packing.CAPACITY
        for n, first in run.slots:
            used[n] += range(first, first + run.bins)
    assert all(sorted(used[n]) == list(range(counts[n])) for n in counts)
    assert sum(r.bins for r in runs) <= 1.02 * sum(n * c for n, c in counts.items()) / sequence_packing.CAPACITY + 1


def test_pieces_carry_the_tokenizer_ids(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "It's  a\n\ntest, déjà vu 123", "word " * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sequence_packing.pack_documents(frame, folder).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(r.length == 2048 for r in pieces[1:])


def test_marks_and_long_gaps_get_the_tokenizer_ids(spark):
    """Texts made up for the test: a document mark within the text, and a very long run of spaces."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two<|endoftext|>three", " " * 1_000_000 + "word", "a  b \n c\u00a0 d 's  ", "x" * 50 + " y"]
    got = sequence_packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, sequence_packing.END_OF_DOCUMENT], dtype="<u4")
        pieces = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 9), ("a", "b", "c", None)[i % 4]) for i in range(2000)] + [(-1, None, "a")]
    got = source_mixing.queue_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    got["taken"] = got["size"] * got["turns"].map(len)
    by_source = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "max"})
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.01).all()
    assert source_mixing.source_targets({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((40, 64))
    vectors = np.concatenate([base + draw.standard_normal(base.shape) * s for s in (0, 0.1, 0.2, 0.25)]).astype("float32")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, rows[0][1], None), (904, rows[0][1], 0)]
    got = embedding_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    every = np.concatenate([vectors, vectors[:1]]).astype(float)
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows] + [0])
    near = (every @ every.T >= embedding_duplicates.MIN_COSINE) & (label[:, None] == label)
    assert {r.vec_id: r.n_links for r in got} == {
        **{i: int(n) for i, n in zip([*range(len(rows)), 904], near.sum(axis=1) - 1)}, 900: 0, 901: 0, 902: 0, 903: 0}


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "HTTP://Www.Example.ORG/es/1?q", "http://example.org/en/12", "http://example.org/en/2", "http://notorg/en/"]
    urls += [f"http://a.example.com/fr/{i}" for i in range(40)] + [f"http://b.example.com/de/{i}" for i in range(40)]
    urls += ["http://a.example.net/fr/7", "http://b.example.net/de/7"]
    got = [(r.host, r.rule, r.verdict) for r in sorted(url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect())]
    assert got[0][:2] == got[1][:2] == ("", None)
    assert got[2:5] == [("www.example.org", "example.org/es/", "block"), ("example.org", "example.org/en/1", "block"), ("example.org", "org/", "allow")]
    assert got[5][1] is None and [g[2] for g in got[-2:]] == ["allow", "block"]


def test_url_scores_are_exact_however_many_urls_are_counted(spark):
    """URLs made up of random letters, with more different runs of characters than a small table could tell apart."""
    rng = np.random.default_rng(5)
    letters = {"org": "abcdefghijklmnopqrst", "com/de": "ghijklmnopqrstuvwxyz"}

    def made_up(kind: str, n: int) -> list[str]:
        return ["".join(x) for x in rng.choice(list(letters[kind]), (n, 40))]

    known = [f"http://a.org/{x}" for x in made_up("org", 6000)] + [f"http://a.com/de{x}" for x in made_up("com/de", 6000)]
    rules = (("allow", "org/"), ("block", "com/de"))
    judged = [f"http://a.net/{x}" for x in made_up("org", 50) + made_up("com/de", 50)]
    frame = spark.createDataFrame(list(enumerate(known + judged)), "page_id long, url string")
    got = {r.url: r for r in url_filter.filter_urls(frame, rules).where("rule is null").collect()}
    assert [got[u].verdict for u in judged] == ["allow"] * 50 + ["block"] * 50

    order = url_filter.ORDER
    models = []
    for urls in (known[:6000], known[6000:]):
        contexts, characters = Counter(), Counter()
        for url in urls:
            padded = "\x02" * order + url
            for i in range(order, len(padded)):
                for k in range(order + 1):
                    contexts[padded[i - k:i]] += 1
                    characters[padded[i - k:i + 1]] += 1
        models.append((contexts, characters))
    for url in judged[::10]:
        padded, score = "\x02" * order + url, 0.0
        for i in range(order, len(padded)):
            for sign, (contexts, characters) in zip((1, -1), models):
                likely = 1 / 256
                for k in range(order + 1):
                    likely = (characters[padded[i - k:i + 1]] + url_filter.BACKOFF * likely) / (contexts[padded[i - k:i]] + url_filter.BACKOFF)
                score += sign * np.log(likely)
        assert abs(got[url].score - score / len(url)) < 1e-6


def test_words_with_marks_get_the_tokenizer_ids():
    """Texts put together at random, with marks, quotes and digits around words, for the test."""
    folder = os.environ["TOKENIZER_DIR"]
    encoder, tokenizer = sequence_packing.Encoder(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    draw = np.random.default_rng(4)
    parts = ["the", "house", "don", "'t", "'s", "été", "ẞ", "x²", "12", ".", "...", "!!", "###", "<|endoftext|>", "|", "*", "(", ")", '"', " ", " ", " ", " ", "\n", "  ", "\u4e2d", "_"]
    for _ in range(3000):
        text = "".join(draw.choice(parts, draw.integers(1, 25)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
