"""Quality rules: text statistics and a likelihood ratio between trusted and raw text.

Each document's words and word pairs are hashed into a fixed number of features. Two
multinomials are counted over them: one from documents that people labelled as good (the
trusted target), one from every document. A text's score is the mean log ratio of the two
over its features, so its length does not matter, and one threshold decides all documents.
Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.staging import other_columns_aside, read_table, staged

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Number of hashed features, and the occurrences of each that are assumed beforehand.
FEATURES, PRIOR = 1 << 16, 10.0
#: At most so many labelled documents make up the trusted target.
TARGET_DOCUMENTS = 100_000
#: Lowest mean log ratio of a kept document.
MIN_SCORE = -0.12


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _between_spaces(text: Column) -> Column:
    """What stands between the single spaces of the text: its words, and empty strings."""
    return F.split(F.translate(text, SPACES, " " * len(SPACES)), " ")


def _word_hashes(parts: Column) -> Column:
    """A hash for each word, in order."""
    return F.transform(F.array_remove(parts, ""), lambda w: F.xxhash64(w))


def _feature(*hashes: Column) -> Column:
    return F.pmod(F.xxhash64(*hashes), F.lit(FEATURES)).cast("int")


def _features(words: Column) -> Column:
    """Hashed single words, then hashed pairs of neighbours."""
    pairs = F.transform(F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda w, i: _feature(F.get(words, i), w))
    return F.concat(F.transform(words, lambda w: _feature(w)), pairs)


def _words_in_repeats(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once."""
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    def repeated(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, i: (w.h == F.get(ordered, i + 1).h).eqNullSafe(True)
                         | (w.h == F.get(ordered, i - 1).h).eqNullSafe(True))
        return _bound(F.sort_array(F.transform(again, lambda w: w.at)), covered)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            _bound(F.sort_array(placed), repeated))

    return _bound(windows, count)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log ratio of each feature's frequency in trusted documents to that in all documents.

    ``trusted`` lists ids of good documents; at most ``TARGET_DOCUMENTS`` of them, chosen by a
    hash of the id, are used, which bounds what is broadcast. Every document's words are
    counted. The result is one row with one array, an entry per feature, whatever the size of
    the corpus.
    """
    target = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
              .withColumn("good", F.lit(1)))
    features = (docs.join(F.broadcast(target), "doc_id", "left")
                .select("good", F.explode(_bound(_word_hashes(_between_spaces(F.col("text"))), _features)).alias("feature")))
    counts = staged(features.groupBy("feature").agg(F.count("*").alias("raw"), F.count("good").alias("good")))
    raw, good = counts.agg(F.sum("raw"), F.sum("good")).first()
    expected = F.col("raw") * ((good or 0) / (raw or 1))
    # The model goes along with every row while it is judged, so its numbers are kept short.
    ratio = F.log((F.col("good") + PRIOR) / (expected + PRIOR)).cast("float")
    every = docs.sparkSession.range(FEATURES).select(F.col("id").cast("int").alias("feature"))
    filled = every.join(counts.select("feature", ratio.alias("ratio")), "feature", "left").fillna(0.0, ["ratio"])
    return staged(filled.agg(F.sort_array(F.collect_list(F.struct("feature", "ratio"))).getField("ratio").alias("ratios")))


@other_columns_aside("doc_id", "text", added=("n_words", "n_repeat_words", "score", "word_chars", "base_failed", "kept", "n_symbols", "n_dup_lines"))
def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics, score and verdict of every document.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (1 = good).
    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in repeated three-word windows), ``base_failed``, ``score``
    and ``kept`` to the columns of ``docs``. A null or wordless text counts zero everywhere and
    fails. Repeated rows are judged one by one and alike. Without good labels there
    is no target and common words score low; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))

    def measured(words: Column) -> Column:
        values = F.transform(_features(words), lambda f: F.get("ratios", f))
        features = F.greatest(2 * F.size(words) - 1, F.lit(1))
        return F.struct(F.size(words).cast("long").alias("n_words"), _words_in_repeats(words).alias("n_repeat_words"),
                        (F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / features).alias("score"))

    def counted(parts: Column) -> Column:
        spaces = F.size(parts) - 1
        return F.struct(_bound(_word_hashes(parts), measured).alias("words"), (F.length(text) - spaces).cast("long").alias("word_chars"))

    def judged(found: Column) -> Column:
        words = found.words
        failed = (words.n_words < MIN_WORDS) | (100 * words.n_repeat_words > MAX_REPEATED_PERCENT * words.n_words)
        return F.struct(words.n_words.alias("n_words"), words.n_repeat_words.alias("n_repeat_words"), words.score.alias("score"),
                        found.word_chars.alias("word_chars"), failed.alias("base_failed"),
                        (~failed & (words.score >= MIN_SCORE)).alias("kept"))

    model = log_ratios(docs, labels.where("quality = 1"))
    return docs.withColumn("ratios", model.scalar()).withColumns({
        "judged": _bound(_bound(_between_spaces(text), counted), judged),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
    }).select(*docs.columns, "judged.*", "n_symbols", "n_dup_lines")


@other_columns_aside("doc_id", "text")
def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps."""
    return quality_verdicts(docs, labels).where("kept")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs, read_table(spark, source_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
