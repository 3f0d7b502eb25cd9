"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed vocabulary. The likelihood of a
word in a language is the sum over all ways to cut it into pieces, which a forward pass adds
up from left to right; numbers that get small are scaled, so words may have any length. A text's likelihood is the product over its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.hashing import mixed
from ledgerlens.llm.staging import other_columns_aside, read_table

WORD_START = "▁"
#: Characters of a word whose pieces are looked up together, and after which the pass rescales.
BLOCK_CHARACTERS, SCALE_EVERY = 1024, 16
UNKNOWN = "und"


def _hashes(codes: np.ndarray, length: int, shorter: np.ndarray | None) -> np.ndarray:
    """Hash of the ``length`` characters from each column on, given those of one character less."""
    last = codes[:, length - 1:].astype(np.uint64)
    return mixed(last if shorter is None else shorter[:, :-1] * np.uint64(0x9E3779B97F4A7C15) + last)


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of the vocabulary's pieces, and the length of the longest."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces: dict[int, list[str]] = {}
    for i in range(model.vocab_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            pieces.setdefault(len(model.id_to_piece(i)), []).append(model.id_to_piece(i))
    found = []
    for length, group in pieces.items():
        codes, h = _codes(group, length), None
        for k in range(1, length + 1):
            h = _hashes(codes, k, h)
        found.append(h[:, 0])
    return np.unique(np.concatenate(found)), max(pieces)


def _segments(words: Iterable[str], vocabulary: np.ndarray, longest: int) -> Iterator[tuple[list[int], int, int, dict[int, np.ndarray]]]:
    """Words of equal length together, in blocks of their characters.

    Yields the words' positions, their length, the block's first character, and the numbers of
    the pieces that start in the block, by piece length. What is no piece has the number
    ``len(vocabulary)``.
    """
    by_length: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        at, group = by_length.setdefault(len(word), ([], []))
        at.append(i)
        group.append(word)
    for length, (at, group) in by_length.items():
        every = _codes(group, length)
        for first in range(0, length, BLOCK_CHARACTERS):
            codes, h, pieces = every[:, first:first + BLOCK_CHARACTERS + longest - 1], None, {}
            for k in range(1, min(codes.shape[1], longest) + 1):
                h = _hashes(codes, k, h)
                some = h[:, :BLOCK_CHARACTERS]
                number = np.minimum(np.searchsorted(vocabulary, some), len(vocabulary) - 1)
                pieces[k] = np.where(vocabulary[number] == some, number, len(vocabulary))
            yield at, length, first, pieces


def _log_chances(words: Iterable[str], count: int, chances: np.ndarray, vocabulary: np.ndarray, longest: int) -> np.ndarray:
    """Log likelihood of each of ``count`` words in every language, over all its segmentations."""
    logs, slots = np.zeros((count, chances.shape[1])), longest + 1
    for at, length, first, pieces in _segments(words, vocabulary, longest):
        if first == 0:
            # Sums of the segmentations up to the next characters, in a ring.
            ahead, scale = np.zeros((slots, len(at), chances.shape[1])), np.zeros((len(at), 1))
            ahead[0] = 1
        for start in range(first, min(first + BLOCK_CHARACTERS, length)):
            if start % SCALE_EVERY == SCALE_EVERY - 1:
                top = ahead[start % slots].max(axis=1, keepdims=True)
                ahead /= top
                scale += np.log(top)
            now = ahead[start % slots].copy()
            ahead[start % slots] = 0
            for k in range(1, min(longest, length - start) + 1):
                number = pieces[k][:, start - first]
                known = number < len(vocabulary) if k > 1 else slice(None)
                ahead[(start + k) % slots, known] += now[known] * chances[number[known]]
        if first + BLOCK_CHARACTERS >= length:
            logs[at] = np.log(ahead[length % slots]) + scale
    return logs


def _words(text: str | None) -> list[str]:
    """Lower-cased words with a mark before them."""
    return [WORD_START + w for w in (text or "").replace("\0", " ").lower().split()]


def learn_languages(docs: DataFrame, model_file: str) -> dict[str, np.ndarray]:
    """Piece probabilities of every ``lang`` in ``docs`` (``text, lang``).

    All occurrences of pieces in all texts count. The result has one number per language and
    piece, so its size doesn't depend on the corpus.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, longest = _vocabulary(model_file)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                words: Counter = Counter()
                for text in texts:
                    words.update(_words(text))
                times, total = np.array(list(words.values()), dtype=float), np.zeros(len(vocabulary) + 1)
                for at, _, _, pieces in _segments(words, vocabulary, longest):
                    for number in pieces.values():
                        total += np.bincount(number.ravel(), np.repeat(times[at], number.shape[1]), len(total))
                used = np.flatnonzero(total[:-1])
                yield pd.DataFrame({"lang": lang, "piece": used, "n": total[used].astype("int64")})

    counted = (docs.where("lang is not null and text is not null").select("lang", "text").mapInPandas(count, "lang string, piece int, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    size, models = len(_vocabulary(model_file)[0]), {}
    for lang, part in counted.groupby("lang"):
        n = np.full(size + 1, 0.5)
        n[part["piece"].to_numpy(dtype=int)] += part["n"].to_numpy(dtype=float)
        models[lang] = n / n.sum()
    return models


@other_columns_aside("text", added=("lang_pred", "score"))
def identify_languages(docs: DataFrame, models: dict[str, np.ndarray], model_file: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from ``text`` alone.

    ``score`` is the language's share of the likelihood (0 to 1). A text that is null or has no
    letter is ``und`` with score 0, and so is every text when no language was learned. On equal
    likelihood the first language by name wins. Repeated rows are judged alike; an empty table
    gives an empty result. Columns with the names that are added are replaced.
    """
    langs = sorted(models)
    chances = np.stack([models[x] for x in langs], axis=1) if langs else None

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, longest = _vocabulary(model_file)
        for frame in frames:
            index: dict[str, int] = {}
            found = [[index.setdefault(w, len(index)) for w in _words(t)] if langs else [] for t in frame["text"]]
            logs = _log_chances(index, len(index), chances, vocabulary, longest) if langs else None
            names, scores = [], []
            for text, words in zip(frame["text"], found):
                if not words or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = logs[words].sum(axis=0)
                best = int(total.argmax())
                names.append(langs[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield frame.assign(lang_pred=names, score=scores)

    return docs.mapInPandas(judge, T.StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    models = learn_languages(docs.where(~held_out), model_file)
    judged = identify_languages(docs.select(F.struct("doc_id").alias("row"), held_out.alias("held_out"), "text"), models, model_file)
    return judged.select("row.doc_id", "held_out", "lang_pred", "score")
