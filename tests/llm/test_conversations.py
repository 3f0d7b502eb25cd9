"""Repair and shared beginnings of conversations on small made-up turns."""

from __future__ import annotations

import hashlib

from ledgerlens.llm.conversation_repair import repair_conversations, repair_reports
from ledgerlens.llm.prefix_trie import prefix_trie
from ledgerlens.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn long, role string, text string, copy int, kind string, node string"


def frame(spark, turns):
    return spark.createDataFrame([(*t, 1, "k", "n") for t in turns], TURNS)


def test_repair_gives_the_cheapest_sound_conversation(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 3, "assistant", "cut of"),
        (3, 0, "assistant", "x."), (3, 1, "assistant", None),
        (None, None, None, "nobody."), (None, 4, "assistant", "yes."), (None, 4, "assistant", "yes."),
    ]
    edits = repair_conversations(frame(spark, turns))
    got = {}
    for r in sorted(edits.collect(), key=lambda r: (r.conv_id or 0, r.step)):
        got.setdefault(r.conv_id, []).append((r.edit, r.repaired_role, r.text, r.fault))
    assert got[1] == [("K", "system", "Be kind.", None), ("K", "user", "Hello.", None), ("K", "assistant", "Hi.", None)]
    assert got[2] == [("K", "user", "One?", None), ("I", "assistant", None, None), ("K", "user", "Two?", None), ("K", "assistant", "cut of", "truncated")]
    assert got[3] == [("I", "user", None, None), ("K", "assistant", "x.", None), ("D", None, " ", "blank")]
    assert [e[0] for e in got[None]] == ["R", "K", "D"] and got[None][2][3] == "duplicate"
    reports = {r.conv_id: r for r in repair_reports(edits).collect()}
    assert (reports[2].gaps, reports[2].cost, reports[2].audit, reports[2].illegal) == (1, 6, "KIKK", 1)
    assert reports[3].repaired_sha256 == hashlib.sha256(b"user:\nassistant:x.").hexdigest()
    assert edits.limit(0).count() == 0 and repair_reports(repair_conversations(frame(spark, []))).count() == 0


def test_one_very_long_conversation_is_repaired_across_batches(spark):
    n = 60_001
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('text ', id, '.') AS text")
    report = repair_reports(repair_conversations(turns)).collect()
    assert [(r.gaps, r.cost, r.audit) for r in report] == [(0, 3, "K" * n + "I")]


def test_tree_keeps_every_key():
    tree, keys = RadixTree(), [bytes([a, b, c % 7]) for a in range(100) for b in (1, 2) for c in range(3)] + [b"", b"\x01", b"\x01\x01\x01\x01"]
    for key in keys:
        tree.insert(key, len(key))
    found, paths = {}, {}
    for node, above in tree.nodes():
        paths[node] = paths.get(above, b"") + node.path
        if node.value is not None:
            found[paths[node]] = node.value
    assert found == {key: len(key) for key in keys}


def test_shared_beginnings(spark):
    turns = [(5, 0, "user", "a"), (5, 1, "assistant", "bb"), (3, 0, "user", "a"), (3, 1, "assistant", "bb"), (3, 2, "user", None),
             (4, 1, "user", "a"), (4, None, "", "first"), (None, 0, "user", "a")]
    members = spark.createDataFrame([(9,), (5,)], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:7] for r in prefix_trie(frame(spark, turns), members).collect()}
    assert got == {
        (3, 0): (None, 5, 2, 2, 2 + 2), (3, 1): (3, 3, 1, 1, 2 + 2), (3, 2): (3, 2, 1, 1, 2), (3, 3): (3, 1, 0, 1, 0),
        (4, 1): (3, 1, 1, 1, 0), (4, 2): (4, 1, 0, 1, 0)}
    assert prefix_trie(frame(spark, [])).count() == 0
