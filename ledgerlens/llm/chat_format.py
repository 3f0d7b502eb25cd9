"""Chat formatting with Spark expressions only.

A conversation's turns are collected and sorted, neighbouring turns of one role merge into a
block, and blocks are joined into one text:

    <|user|>
    first text<|next|>second text<|end|>
    <|assistant|>
    answer<|end|>

Texts that contain control strings, of this template or of other common ones, get a backslash
inside them, so none of their text reads as a mark; :func:`unescaped` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>\n"
#: A backslash, or the first character of a control string such as <|end|>, </s>, <<SYS>> or [/INST].
CONTROL_START = r"\\|<(?=[|/s<])|\|(?=>)|\[(?=/?[A-Z])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_START, "$0\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _blocks(turns: Column) -> Column:
    """Neighbouring turns of one role, as one array each."""
    starts = F.filter(F.transform(turns, lambda t, i: F.when((i == 0) | (F.get(turns, i - 1).role != t.role), i)), F.isnotnull)

    def cut(starts: Column) -> Column:
        return F.transform(starts, lambda s, i: F.slice(turns, s + 1, F.coalesce(F.get(starts, i + 1), F.size(turns)) - s))

    return F.flatten(F.transform(F.array(starts), cut))


def _segments(block: Column) -> Column:
    """A block's marks and texts in order; assistant texts are under the loss mask."""
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    role, mark = F.get(block, F.lit(0)).role, F.lit(False)
    texts = F.flatten(F.transform(block, lambda t, i: F.array(
        segment(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), mark), segment(escaped(t.text), t.role == "assistant"))))
    return F.concat(F.array(segment(F.concat(F.lit("<|"), escaped(role), F.lit("|>\n")), mark)), texts, F.array(segment(F.lit(END), mark)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``).

    ``segments`` is the formatted conversation in pieces, each with its loss flag, and
    ``formatted`` the pieces joined. Turns with one number go by role and text, those
    without a number come first; repeated rows stay; a null role or text counts as empty; null ids form one conversation; other columns
    are ignored; an empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.flatten(F.transform(F.array("turns"), lambda t: F.transform(_blocks(t), _segments))))
    return (ordered.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(block, r"\|>\n", 2)
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<\|next\|>"), lambda text: F.struct(
            unescaped(F.substring(F.get(parts, F.lit(0)), 3, 1 << 30)).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and describe what is read back from the formatted text."""
    back = format_conversations(turns).withColumns({
        "turns": read_turns(F.col("formatted")),
        "loss": F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text)), "")})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
