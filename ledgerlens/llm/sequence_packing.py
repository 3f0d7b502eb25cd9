"""Packing token sequences by linear grouping and best fit.

How full the sequences get depends only on how many pieces there are of each length, and a
piece has at most ``capacity`` tokens. So Spark tokenises and counts, the packing is planned
on the table of counts, whose size doesn't grow with the corpus, and Spark hands every piece
its place:

1. Large lengths are sorted and cut into groups of equal cardinality, each rounded up to its
   longest member, which leaves few different sizes.
2. Configurations of these sizes that fill a sequence best are used as often as they can be.
3. The real pieces take the places of their group.
4. Small pieces go by best fit into the room that is left.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import read_table, staged

CAPACITY = 2048
#: Pieces up to this share of a sequence are small.
SMALL_SHARE = 8
#: Size groups of the large pieces.
GROUPS = 256
END_OF_DOCUMENT = 0
#: A single space between two words. No token reaches across it, so the parts are encoded one by one.
WORD_BREAK = re.compile(r"(?<=\S)(?= \S)")
GAP = re.compile(r"\s\s|^ | \Z")
#: Signs behind a word that are tokens of their own, whatever the word.
MARKS = ".,;:!?&$%#*()\""
#: Characters of different words whose ids a worker remembers at a time.
REMEMBERED_CHARACTERS = 14_000_000


@dataclass
class Run:
    """``bins`` alike sequences; each slot is a length and the number of its first piece."""

    bins: int
    room: int
    slots: list[tuple[int, int]] = field(default_factory=list)

    def split(self, bins: int) -> Run:
        """Keep the first ``bins`` sequences and return the others."""
        rest = Run(self.bins - bins, self.room, [(length, first + bins) for length, first in self.slots])
        self.bins = bins
        return rest


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Group indexes that fill a sequence best, the largest size that is left among them."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    reach, states = 1, []
    for i in range(first, len(sizes)):
        states.append(reach)
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            reach |= reach << sizes[i]
        reach &= (1 << (room + 1)) - 1
    total, chosen = reach.bit_length() - 1, [first]
    for i in range(len(sizes) - 1, first - 1, -1):
        while not states[i - first] >> total & 1:
            chosen.append(i)
            total -= sizes[i]
    return chosen


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Sequences for ``counts`` pieces of each length; pieces of a length are numbered from 0."""
    used = dict.fromkeys(counts, 0)
    large = sorted((n for n in counts if n > capacity // SMALL_SHARE), reverse=True)
    quota = max(1, -(-sum(counts[n] for n in large) // GROUPS))
    groups: list[list[list[int]]] = []
    filled = quota
    for length in large:
        todo = counts[length]
        while todo:
            if filled == quota:
                groups.append([])
                filled = 0
            take = min(todo, quota - filled)
            groups[-1].append([length, take])
            todo, filled = todo - take, filled + take
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]

    runs: list[Run] = []
    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        for i in chosen:
            left[i] -= times
        open_runs = [Run(times, capacity)]
        for i in chosen:
            done = []
            while open_runs:
                run, (length, n) = open_runs.pop(), groups[i][0]
                if run.bins > n:
                    open_runs.append(run.split(n))
                groups[i][0][1] -= run.bins
                if not groups[i][0][1]:
                    groups[i].pop(0)
                run.slots.append((length, used[length]))
                used[length] += run.bins
                run.room -= length
                done.append(run)
            open_runs = done
        runs += open_runs

    by_room: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        by_room[run.room].append(run)
    for length in sorted((n for n in counts if n <= capacity // SMALL_SHARE), reverse=True):
        todo = counts[length]
        while todo:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), None)
            if room is None:
                run = Run(-(-todo // (capacity // length)), capacity)
                runs.append(run)
                room = capacity
            else:
                run = by_room[room].pop()
            each = min(room // length, todo)
            if run.bins > todo // each:
                rest = run.split(todo // each)
                runs.append(rest)
                by_room[rest.room].append(rest)
            for _ in range(each):
                run.slots.append((length, used[length]))
                used[length] += run.bins
            todo -= each * run.bins
            run.room -= each * length
            by_room[run.room].append(run)
    return runs


class Encoder:
    """Token ids of texts. The ids of words seen so far are kept, four bytes each."""

    def __init__(self, folder: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        #: Ids by text, and by word for words after a single space.
        self.known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self.characters = 0

    def _learn(self, before: str, new: set[str]) -> None:
        """Encode words; one with marks behind it gets its ids from those of the word and of the marks."""
        known, marks = self.known[before], self.known[""]
        marked = [(w, plain) for w in new if (plain := w.rstrip(MARKS)) != w and plain.isalpha()]
        plain_words = new.difference(w for w, _ in marked).union(plain for _, plain in marked)
        for lead, words in ((before, plain_words), ("", {w[len(plain):] for w, plain in marked})):
            words = [w for w in words if w not in self.known[lead]]
            for word, found in zip(words, self.tokenizer.encode_batch_fast([lead + w for w in words], add_special_tokens=False)):
                self.known[lead][word] = array("I", found.ids).tobytes()
                self.characters += len(word)
        for word, plain in marked:
            known[word] = known[plain] + marks[word[len(plain):]]
            self.characters += len(word)

    def _look_up(self, before: str, words: list[str]) -> list[bytes]:
        known = self.known[before]
        ids = list(map(known.get, words))
        if None in ids:
            self._learn(before, {w for w, found in zip(words, ids) if found is None})
            ids = list(map(known.get, words))
        return ids

    def encode(self, text: str) -> np.ndarray:
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {"": {}, " ": {}}, 0
        if GAP.search(text):
            ids = self._look_up("", WORD_BREAK.split(text))
        else:
            first, *words = text.split(" ")
            ids = self._look_up("", [first]) + self._look_up(" ", words)
        return np.frombuffer(b"".join(ids), dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(folder: str) -> Encoder:
    # Each task has one core; threads of its own would take those of other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(folder)


def cut_into_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every document and cut those above ``capacity``; the first piece takes the odd rest.

    ``task`` and ``nth`` number the pieces of each length within the task that made them.
    """

    def tokenised(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, seen = _encoder(tokenizer_dir), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"]):
                ids = np.append(encoder.encode(text or ""), END_OF_DOCUMENT).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:end].tobytes()), task, seen[length]))
                    seen[length] += 1
                    start, end = end, end + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select("doc_id", "text").mapInPandas(
        tokenised, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document (``doc_id, text``) in sequences of at most ``capacity`` tokens.

    A document is its text's token ids followed by an end mark. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text is
    the end mark alone; repeated rows are packed as often as they occur; other columns are
    ignored; an empty table gives an empty result.
    """
    pieces = staged(cut_into_pieces(docs, tokenizer_dir, capacity))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    runs = plan_packing({r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, capacity)

    slots, sequence = [], 0
    for run in runs:
        offset = 0
        for length, first in run.slots:
            slots.append((length, first, sequence, offset))
            offset += length
        sequence += run.bins
    slots.sort()
    lengths, firsts, sequences, offsets = (np.array(x, dtype=np.int64) for x in (zip(*slots) if slots else ([],) * 4))
    bounds = np.searchsorted(lengths, np.arange(capacity + 2))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, number = frame["length"].to_numpy(), (frame["first"] + frame["nth"]).to_numpy()
            at = np.zeros(len(frame), dtype=np.int64)
            for n in np.unique(length):
                here = length == n
                at[here] = bounds[n] + np.searchsorted(firsts[bounds[n]:bounds[n + 1]], number[here], side="right") - 1
            out = frame[["doc_id", "piece", "start", "length", "ids_crc32"]]
            yield out.assign(doc_id=out["doc_id"].astype("Int64"), sequence_id=sequences[at] + number - firsts[at], offset=offsets[at])

    return pieces.join(starts, ["length", "task"]).mapInPandas(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the training sequences, with the tokenizer of ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"])
