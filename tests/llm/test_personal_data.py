"""Personal data: the rules against plain patterns, the tagger on spellings it has not seen placed."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pytest

from ledgerlens.llm import personal_data
from ledgerlens.llm.sequence_tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made-up passages for the tests.
WORDS = ["The meeting is on the second floor and starts late", "Bitte melden Sie sich bei der Zentrale", "please write to the office or call"]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> set:
    out = set()
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.add((kind, *m.span()))
    return out


def test_rules_equal_plain_patterns():
    draw = np.random.default_rng(3)
    for signs in ("0123456789 -", "ab1@.", "12.5", "+1 ()-.5", "a@b.c-1+ 99é"):
        for _ in range(3000):
            text = "".join(draw.choice(list(signs), draw.integers(1, 40)))
            found = personal_data.rule_spans(text)
            assert len(found) == len(set(found)) and set(found) == plain_spans(text), text


def test_rules_read_long_runs_in_one_pass():
    start = time.monotonic()
    for text in ("1" * 400_000, "a" * 400_000, "@" * 400_000, "1." * 200_000, "+1 " + " " * 400_000, "a@" * 200_000):
        personal_data.rule_spans(text)
    assert time.monotonic() - start < 20


@pytest.fixture(scope="module")
def tagger() -> Tagger:
    return Tagger(personal_data.SYMBOLS, 5).fit(*personal_data._examples(WORDS))


def test_tagger_finds_held_out_spans(tagger):
    x, y = personal_data._examples(WORDS, seed=1234)
    tags = tagger.decode(x)
    assert (tags == y)[y > 0].mean() > 0.85 and (tags == y)[tags > 0].mean() > 0.85


def test_spans_of_all_texts(spark, tagger):
    """Numbers and addresses made up for the test."""
    filler = WORDS[0] + ". "
    long_text = filler * 4000 + "call (555) 010-9999 now. " + filler * 4000 + "mail me@host.example.com"
    rows = [(1, None, "x"), (2, "", "x"), (3, filler + "It is version 2.0 of 2024.", "x"), (4, "from 10.0.0.1 to a.b@host.example.org", "x"),
            (4, "from 10.0.0.1 to a.b@host.example.org", "x"), (5, long_text, None), (None, "+1 (555) 010-9999", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in personal_data.find_personal_data(docs, tagger).collect()]
    by_id = dict(got)
    assert len(got) == len(rows) and by_id[1] == by_id[2] == by_id[3] == []
    assert by_id[4] == [("ip", 5, 13, True), ("email", 17, 37, True)]
    assert by_id[None] == [("phone", 0, 17, True)]
    assert [(k, long_text[s:e], r) for k, s, e, r in by_id[5]] == [("phone", "(555) 010-9999", False), ("email", "me@host.example.com", True)]
    assert personal_data.find_personal_data(docs.limit(0), tagger).count() == 0
    assert personal_data.learn_spellings(docs.limit(0)).decode(np.zeros((1, 96), np.uint8)).shape == (1, 96)


def test_documents_keep_all_rule_spans(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, folder).collect()
    order = list(PLAIN)
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        base = sorted(plain_spans(texts[r.doc_id]), key=lambda s: (s[1], order.index(s[0])))
        said = [":".join(map(str, s)) for s in base]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s[0] == k for s in base) for k in order)
        assert r.base_sha256 == hashlib.sha256(",".join(said).encode()).hexdigest()
        assert set(said) <= set(r.spans.split(","))
