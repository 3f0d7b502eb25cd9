"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Four exact rules find the usual spellings. A character tagger
(:mod:`ledgerlens.llm.sequence_tagger`) adds the others, such as ``(555) 010-9999`` or
``name @ host``. It learns from labelled spans in many spellings, put into passages of the
texts themselves. Texts are read in overlapping windows. A span that one window cuts off is
whole in its neighbour, and the spans of all windows are put together per text.

Every span holds a digit or an ``@``, so texts without these, and windows without, have none.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlens.llm.sequence_tagger import Tagger
from ledgerlens.llm.staging import read_table

KINDS = ("email", "ip", "card", "phone")
HINT = "[0-9@]"
#: Signs before the @ of an address. They are read backwards from it; that, the lookbehind and the
#: possessive repeats only spare attempts that cannot match, which keeps the time linear in the text.
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS, PHONE_DIGITS = range(12, 20), range(9, 16)
#: Digits that a span of the tagger must have.
TAGGED_DIGITS = {"email": range(1 << 30), "ip": range(4, 13), "card": CARD_DIGITS, "phone": range(7, 16)}

#: Characters a window holds; neighbours share half of it.
WINDOW = 96
STEP = WINDOW // 2
WINDOWS_AT_ONCE = 1024
#: Passages of the texts that the tagger's examples are put into, and the number of examples.
PASSAGES, PASSAGE_CHARACTERS, EXAMPLES = 300, 400, 3000

#: Spellings with a # for every digit; the last list has what is no personal data.
CARDS = ("################", "#### #### #### ####", "####-####-####-####", "#### ###### #####", "####.####.####.####", "#### #### #### ###")
PHONES = ("+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "+## ### #######", "00## ### ######", "(0###) ######",
          "+##-###-###-###", "(###)###-####")
OTHERS = ("#.#", "#.#.", "#.#.#", "v#.##", "####", "#", "##", "###", "####-##-##", "##.##.####", "##/##/####", "#,###.##", "##:##", "##:##:##", "##%", "#####", "######",
          "####-####", "$###", "#-#", "(#)", "(####)", "@")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the exact rules, those of one kind from left to right without overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if len(_digits(m[0])) in CARD_DIGITS and _luhn(_digits(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if len(_digits(m[0])) in PHONE_DIGITS]
    return found


#: Signs that have a symbol of their own; before them come other signs, digits, small letters, capitals and blanks.
SIGNS = string.punctuation
AT, SYMBOLS = 5 + SIGNS.index("@"), 5 + len(SIGNS)


def _symbol(character: str) -> int:
    if character in SIGNS:
        return 5 + SIGNS.index(character)
    if "0" <= character <= "9":
        return 1
    if character.isalpha():
        return 3 if character.isupper() else 2
    return 4 if character.isspace() else 0


_TABLE = np.array([_symbol(chr(i)) for i in range(1 << 16)], dtype=np.uint8)


def _symbols(text: str) -> np.ndarray:
    return _TABLE[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32), 0xFFFF)]


def _examples(passages: list[str], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with spans in them, and the kind (from 1) that each character belongs to."""
    draw = np.random.default_rng(seed)
    clean = [p for p in (re.sub(HINT, "", p) for p in passages) if p.strip()] or [" "]

    def number(form: str) -> str:
        return re.sub("#", lambda _: str(draw.integers(10)), form)

    def word(least: int) -> str:
        return "".join(draw.choice(list("abcdeimnorstz"), draw.integers(least, 9)))

    def span() -> tuple[int, str]:
        kind = int(draw.integers(0, 7))
        if kind == 1:
            local = word(1) + draw.choice(["", ".", "_", "-"]) + draw.choice([word(1), number("##"), ""])
            return 1, local + draw.choice(["@", "@", " @ ", " at@"]) + ".".join(word(2) + draw.choice(["", number("#")]) for _ in range(draw.integers(1, 4)))
        if kind == 2:
            return 2, draw.choice([".", ".", " . "]).join(str(draw.integers(256)) for _ in range(4))
        if kind == 3:
            return 3, number(draw.choice(CARDS))
        if kind == 4:
            return 4, number(draw.choice(PHONES))
        if kind == 5:
            return 0, "".join(draw.choice(list("0123456789abcdef"), draw.integers(16, 65)))
        return 0, number(draw.choice(OTHERS))

    x, y = np.zeros((EXAMPLES, WINDOW), np.uint8), np.zeros((EXAMPLES, WINDOW), np.int8)
    for i in range(EXAMPLES):
        text, tags = "", []
        while len(text) < 2 * WINDOW:
            passage = clean[draw.integers(len(clean))]
            start = draw.integers(len(passage))
            before = passage[start:start + draw.integers(5, WINDOW)] + draw.choice([" ", " ", " ", "\n", "(", '"', ": "])
            kind, said = span()
            after = draw.choice([" ", " ", " ", ". ", ", ", "\n", "### ", "*** ", ")", '"'])
            text += before + said + after
            tags += [0] * len(before) + [kind] * len(said) + [0] * len(after)
        start = draw.integers(len(text) - WINDOW + 1)
        size = WINDOW if draw.random() < 0.9 else draw.integers(8, WINDOW)
        x[i, :size] = _symbols(text[start:start + size])
        y[i, :size] = tags[start:start + size]
    return x, y


def learn_spellings(docs: DataFrame) -> Tagger:
    """Fit the tagger on spans put into ``PASSAGES`` passages of ``docs`` (``text``), the same ones in every run."""
    mark = F.xxhash64("text")
    start = F.pmod(mark, F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1))) + 1
    some = docs.where("text is not null").select(mark.alias("mark"), F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARACTERS)).alias("passage"))
    passages = [r.passage for r in some.orderBy("mark", "passage").limit(PASSAGES).collect()]
    return Tagger(SYMBOLS, len(KINDS) + 1).fit(*_examples(passages))


def _window_spans(tags: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, str, int, int, bool]]:
    """Runs of one tag: window, kind, place in the text, and whether the window cuts the run off."""
    row, at = np.nonzero(np.diff(np.pad(tags, ((0, 0), (1, 1))), axis=1))
    for r, next_row, first, last in zip(*(a.tolist() for a in (row[:-1], row[1:], at[:-1], at[1:]))):
        if r == next_row and tags[r, first]:
            start, size = int(starts[r]), int(sizes[r])
            last = min(last, size - start)
            yield r, KINDS[tags[r, first] - 1], start + first, start + last, (first == 0 and start > 0) or (last == WINDOW and start + last < size)


def _reconcile(text: str, found: list[tuple[str, int, int, bool]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """One set of spans for a text: whole spans first, then joined parts, none over another or a known one."""
    parts: list[list] = []
    for kind, start, end, _ in sorted((f for f in found if f[3]), key=lambda f: f[1:3]):
        if parts and parts[-1][0] == kind and start <= parts[-1][2]:
            parts[-1][2] = max(end, parts[-1][2])
        else:
            parts.append([kind, start, end])
    whole = sorted({f[:3] for f in found if not f[3]}, key=lambda f: (f[1] - f[2], f))
    taken, added = sorted((s, e) for _, s, e in known), []
    for kind, start, end in [*whole, *map(tuple, parts)]:
        said = text[start:end]
        start += len(said) - len(said.lstrip(" \n.,;:-"))
        end -= len(said) - len(said.rstrip(" \n.,;:-"))
        fits = len(_digits(text[start:end])) in TAGGED_DIGITS[kind] and ("@" in text[start:end]) == (kind == "email")
        if start < end and fits and all(end <= s or e <= start for s, e in taken):
            taken.append((start, end))
            added.append((kind, start, end))
    return added


def _tagged(texts: list[str], known: list[list[tuple[str, int, int]]], tagger: Tagger) -> Iterable[list[tuple[str, int, int]]]:
    """Spans that the tagger adds to each text."""
    windows = []
    for i, text in enumerate(texts):
        symbols = _symbols(text)
        hints = np.flatnonzero((symbols == 1) | (symbols == AT))
        last = max(0, -(-(len(text) - WINDOW) // STEP))
        numbers = np.unique(np.clip(np.concatenate([hints // STEP, hints // STEP - 1]), 0, last))
        windows += [(i, int(k) * STEP) for k in numbers]
    found: list[list] = [[] for _ in texts]
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        some = windows[at:at + WINDOWS_AT_ONCE]
        x = np.zeros((len(some), WINDOW), np.uint8)
        for row, (i, start) in zip(x, some):
            symbols = _symbols(texts[i][start:start + WINDOW])
            row[:len(symbols)] = symbols
        starts, sizes = np.array([s for _, s in some]), np.array([len(texts[i]) for i, _ in some])
        for r, *span in _window_spans(tagger.decode(x), starts, sizes):
            found[some[r][0]].append(tuple(span))
    return [_reconcile(text, f, k) for text, f, k in zip(texts, found, known)]


SPAN = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("by_rule", "boolean")


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans`` to ``docs``: the personal data in ``text``, by start and then by kind.

    ``start`` and ``end`` count characters, the end not included; ``by_rule`` tells the exact
    rules' spans, which may overlap where kinds differ, from those that the tagger adds between
    them. A null or empty text has no spans; repeated rows are judged alike; an empty table
    gives an empty result. Other columns stay; one named ``spans`` is replaced.
    """
    others = F.struct(*[c for c in docs.columns if c != "spans"])
    asked = docs.select(others.alias("row"), F.when(F.col("text").rlike(HINT), F.col("text")).alias("asked"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("asked").to_pylist()
            at = [i for i, t in enumerate(texts) if t]
            known = [rule_spans(texts[i]) for i in at]
            spans: list[list] = [[] for _ in texts]
            for i, base, added in zip(at, known, _tagged([texts[i] for i in at], known, tagger)):
                both = [(k, s, e, True) for k, s, e in base] + [(k, s, e, False) for k, s, e in added]
                spans[i] = [dict(zip(SPAN.names, s)) for s in sorted(both, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, to_arrow_type(T.ArrayType(SPAN)))], ["row", "spans"])

    return asked.mapInArrow(find, T.StructType([asked.schema["row"]]).add("spans", T.ArrayType(SPAN))).select("row.*", "spans")


def _listed(spans):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data of each kind the exact rules find in every document, and where all of it stands."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_spellings(docs))
    by_rule = F.filter("spans", lambda s: s.by_rule)
    kinds = F.transform(by_rule, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(by_rule).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
