"""Deduplication, quality, counting and language operators against plain versions on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import language_id, near_duplicates, quality_rules, repeated_passages, token_counts
from ledgerlens.llm.signature_tree import join_block, similar

DOCS = "doc_id long, text string, lang string, source string, extra int"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCS)


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("block", [4, 1024])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "PILOTS", 1)
    texts = [None, "", "  ", "one two", "ONE two", "one two three"]
    for seed in range(4):
        base = words(seed, 150)
        texts += [" ".join(base), " ".join(base)]
        for k in range(8):
            edited = base.copy()
            edited[(17 * k) % 150] = "changed"
            edited[(40 * k + 9) % 150] = f"edit{k}"
            texts.append(" ".join(edited))
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicates.near_duplicate_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    kept = near_duplicates.keep_one_of_each_group(docs(spark, texts)).collect()
    assert {r.doc_id for r in kept} == {i for i, c in enumerate(component) if i == c}


def test_tree_join_finds_every_group():
    draw = np.random.default_rng(5)
    sets = []
    for _ in range(30):
        base = draw.integers(0, 2**63, 60, dtype=np.uint64)
        sets += [np.unique(np.concatenate((base[k:], draw.integers(0, 2**63, k, dtype=np.uint64)))) for k in range(6)]

    def groups(links):
        label = list(range(len(sets)))
        for _ in range(12):
            for i, j in links:
                label[i] = label[j] = min(label[i], label[j])
        return label

    every = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j], 80)]
    assert groups(join_block(sets, range(len(sets)), 80)) == groups(every)


@pytest.mark.parametrize(("block", "length"), [(2, 400), (8192, 400), (8192, 200)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, block, length):
    monkeypatch.setattr(repeated_passages, "BLOCK_CHUNKS", block)
    passage, other = " ".join(words(1, 130)), " ".join(words(2, 90))
    texts = [None, "", "short", "é" * 450, other, other]
    texts += [" ".join(words(10 + k, 30)) + passage[k:] + " ".join(words(20 + k, 40)) for k in range(5)]
    bodies = [(t or "").encode() for t in texts]
    seen: dict = {}
    for i, b in enumerate(bodies):
        for k in range(len(b) - length + 1):
            seen.setdefault(b[k:k + length], []).append((i, k))
    covered = [np.zeros(len(b), dtype=bool) for b in bodies]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            covered[i][k:k + length] = True
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs(spark, texts), length).collect()}
    for i, (body, cut) in enumerate(zip(bodies, covered)):
        assert bytes(got[i].kept) == np.frombuffer(body, dtype=np.uint8)[~cut].tobytes()
        assert got[i].n_removed == cut.sum() and got[i].n_bytes == len(body)


def test_chunks_of_short_texts_are_made_and_cut_together():
    bodies = [" ".join(words(k, 60)).encode() for k in range(40)] + [None, b"short"]
    frame = pd.DataFrame({"text_id": range(len(bodies)), "body": bodies})
    (chunks,) = repeated_passages._chunks(iter([frame]), 200)
    alone = pd.concat([c for k in range(len(bodies)) for c in repeated_passages._chunks(iter([frame[k:k + 1]]), 200)])
    assert chunks.to_numpy().tolist() == alone.to_numpy().tolist()

    wanted = chunks.assign(variants=2).groupby("text_id").agg(list).map(np.array).reset_index()
    (cut,) = repeated_passages._cut_chunks(iter([wanted.merge(frame, on="text_id")]))
    assert cut["body"].tolist() == [bodies[c.text_id][c.start:c.start + c.size] for c in chunks.itertuples()]
    assert cut["content"].tolist() == chunks["content"].tolist()


def test_quality_rules(spark):
    good = [" ".join(words(k % 7, 80)) for k in range(30)]
    junk = [" ".join(w + "&&&" for w in words(0, 80)) for _ in range(30)]
    frame = docs(spark, good + junk + [None, "a b c a b c", "x\n\nx\n x"])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 30, 2)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(frame, labels).collect()}
    assert all(got[i].kept for i in range(30)) and not any(got[i].kept for i in range(30, 63))
    assert (got[60].n_words, got[61].n_repeat_words, got[62].n_dup_lines, got[30].n_symbols) == (0, 6, 1, 240)


def test_token_counts_equal_greedy_matching():
    vocabulary = ["▁", "▁a", "ab", "abc", "bcd", "b", "c", "d", "cde", "▁abcx"]
    counter = token_counts.TokenCounter(vocabulary)

    def greedy(text):
        n = 0
        while text:
            size = next((k for k in range(len(text), 0, -1) if text[:k] in vocabulary), 0)
            n += 1 if size else len(text[0].encode())
            text = text[size or 1:]
        return n

    draw = random.Random(3)
    for _ in range(2000):
        word = "".join(draw.choices("abcdexé", k=draw.randint(1, 12)))
        assert counter[word] == greedy("▁" + word), word


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(("the house and the garden", "das Haus und der Garten")[i % 2].split() * 3), ("en", "de")[i % 2]) for i in range(20)]
    frame = spark.createDataFrame([*rows, (20, None, None), (21, "12 34", None)], "doc_id long, text string, lang string")
    models = language_id.learn_languages(frame, MODEL)
    got = language_id.identify_languages(frame, models, MODEL).collect()
    assert [r.lang_pred for r in sorted(got)] == ["en", "de"] * 10 + ["und", "und"]
    assert language_id.identify_languages(frame, {}, MODEL).where("lang_pred <> 'und'").isEmpty()


def test_forward_pass_sums_all_segmentations():
    vocabulary, longest = language_id._vocabulary(MODEL)
    assert longest > 6
    chances = np.random.default_rng(2).dirichlet(np.ones(len(vocabulary) + 1), 3).T

    def number(piece):
        codes, h = language_id._codes([piece], len(piece)), None
        for k in range(1, len(piece) + 1):
            h = language_id._hashes(codes, k, h)
        at = int(np.searchsorted(vocabulary, h[0, 0]))
        return at if at < len(vocabulary) and vocabulary[at] == h[0, 0] else len(vocabulary)

    def plain(word):
        """Logarithms of the sums, from the end of the word."""
        sums = {len(word): np.zeros(3)}
        for i in range(len(word) - 1, -1, -1):
            ways = [np.log(chances[n]) + sums[j] for j in range(i + 1, min(len(word), i + longest) + 1)
                    if (n := number(word[i:j])) < len(vocabulary) or j == i + 1]
            sums[i] = np.logaddexp.reduce(ways)
        return sums[0]

    words = ["▁the", "▁international", "▁straße", "▁\u4e2d\u6587", "▁" + "donaudampfschiffahrt" * 120]
    got = language_id._log_chances(words, len(words), chances, vocabulary, longest)
    assert np.allclose(got, [plain(w) for w in words])


def test_empty_tables(spark):
    empty = docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert repeated_passages.remove_repeated_passages(empty).isEmpty()
    assert quality_rules.quality_verdicts(empty, labels).isEmpty()
    assert token_counts.count_tokens(empty, MODEL).isEmpty()
    assert language_id.learn_languages(empty, MODEL) == {}
