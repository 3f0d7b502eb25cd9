"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie. Where no child fits the next character, a node's failure link leads
to the node that the greedy split would have reached by then, and the node knows how many
tokens that split has finished on the way. So lengths come out without any piece being built.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.staging import read_table

WORD_START = "\u2581"
#: Different words whose counts a task remembers at a time.
REMEMBERED_WORDS = 500_000


class TokenCounter(dict):
    """Number of tokens of a word, worked out when it is first asked for."""

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        pieces = set(vocabulary) - {""}
        # A character that is no piece by itself costs its UTF-8 bytes.
        cost = {c: 1 if c in pieces else len(c.encode()) for piece in pieces for c in piece}
        self.children: list[dict[str, int]] = [{}]
        self.link, self.popped = [0], [0]
        level = [(0, 0, sorted(pieces))]
        while level:
            below = []
            for node, depth, words in level:
                by_character: dict[str, list[str]] = {}
                for word in words:
                    if len(word) > depth:
                        by_character.setdefault(word[depth], []).append(word)
                for character, rest in by_character.items():
                    child = len(self.link)
                    self.children.append({})
                    if len(rest[0]) == depth + 1 or not depth:
                        link, popped = 0, 1 if depth else cost[character]
                    else:
                        link, popped = self._follow(self.link[node], character, self.popped[node])
                    self.link.append(link)
                    self.popped.append(popped)
                    below.append((child, depth + 1, rest))
                    self.children[node][character] = child
            level = below

    def _follow(self, node: int, character: str, done: int) -> tuple[int, int]:
        """Node and finished tokens once ``character`` is read at ``node``."""
        while character not in self.children[node]:
            if not node:
                return 0, done + len(character.encode())
            done += self.popped[node]
            node = self.link[node]
        return self.children[node][character], done

    def __missing__(self, word: str) -> int:
        node = done = 0
        for character in WORD_START + word:
            node, done = self._follow(node, character, done)
        while node:
            done += self.popped[node]
            node = self.link[node]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = done
        return done


@lru_cache(maxsize=1)
def _counter(model_file: str) -> TokenCounter:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    return TokenCounter(model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs`` (``doc_id, text``).

    Words are split at white space and begin with the vocabulary's word mark. Null and empty
    texts have no tokens; repeated rows stay; other columns are ignored; an empty table gives
    an empty result. The vocabulary comes from a sentencepiece ``model_file``.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(model_file)
        for frame in frames:
            sizes = []
            for text in frame["text"]:
                words = (text or "").split()
                sizes.append((len(words), sum(map(counter.__getitem__, words))))
            n = pd.DataFrame(sizes, columns=["n_words", "n_tokens"], dtype="int64")
            yield n.assign(doc_id=frame["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))[["doc_id", "n_words", "n_tokens"]]

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with the vocabulary of ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
