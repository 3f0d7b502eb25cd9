"""URL filter: rules first, then a character language-model ratio.

URLs that a rule decides train two variable-order Markov models, one of accepted and one of
rejected URLs. The others are judged by the mean difference of their log-likelihoods, against
a threshold calibrated on the URLs that rules decide. A byte and the bytes before it fit into
one number, so counts are exact. They stay in Spark tables, which grow with the URLs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.staging import other_columns_aside, read_table, staged

#: Verdict, then host and path prefix. A rule holds for the host's subdomains too.
DEFAULT_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
                 ("allow", "com/fr/"), ("block", "com/de/"))
#: Bytes before a byte that its likelihood depends on; one more must fit into 63 bits.
ORDER = 5
#: Weight of the next shorter context, in characters seen.
BACKOFF = 4.0
#: Scores are added up as whole numbers of this size, so that equal URLs score the same in any order.
SCORE_UNIT = 1e-9
_START = b"\x02" * ORDER


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path; both empty for null or without ``://``."""
    whole, letters = F.coalesce(url, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(whole, pattern, 1), letters, letters.lower()), F.regexp_extract(whole, pattern, 2)


def match_rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: pd.Series) -> pd.Series:
    """Every byte of a URL with the ``ORDER`` bytes before it, as a number whose last digit to base 256 is the byte."""
    found = []
    for url in urls:
        data = np.frombuffer(_START + (url or "").encode(), dtype=np.uint8).astype(np.int64)
        found.append(sum(data[ORDER - k:len(data) - k] << 8 * k for k in range(ORDER + 1)))
    return pd.Series(found, dtype=object)


def _log_ratios(counts: DataFrame) -> DataFrame:
    """``ratio`` of each ``gram``: log-likelihood of its last byte in accepted URLs less that in rejected ones.

    ``counts`` has the occurrences of every gram, ``allow`` and ``block``. No key of a join or
    window here has more than 256 rows, one for each byte, however common it is in the URLs.
    """
    likely = counts.sparkSession.range(1).select(F.col("id").alias("shorter"), *(F.lit(1 / 256).alias(f"{v}_likely") for v in ("allow", "block")))
    same_context = Window.partitionBy(F.shiftright("gram", 8))
    for k in range(ORDER + 1):
        seen = (counts.groupBy((F.col("gram") % 256 ** (k + 1)).alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
                .select("gram", (F.col("gram") % 256 ** k).alias("shorter"), "allow", "block",
                        *(F.sum(v).over(same_context).alias(f"{v}_context") for v in ("allow", "block"))))
        likely = seen.join(likely, "shorter").select(F.col("gram").alias("shorter"), *(
            ((F.col(v) + BACKOFF * F.col(f"{v}_likely")) / (F.col(f"{v}_context") + BACKOFF)).alias(f"{v}_likely") for v in ("allow", "block")))
    return likely.select(F.col("shorter").alias("gram"), (F.log("allow_likely") - F.log("block_likely")).alias("ratio"))


@other_columns_aside("url", added=("host", "path", "rule", "score", "verdict"))
def filter_urls(pages: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Judge every row of ``pages`` by its ``url``.

    Adds ``host``, ``path``, ``rule`` (null where none fits), ``score`` (mean log-likelihood
    difference per byte; positive is like accepted URLs) and ``verdict`` to the columns of
    ``pages``. A null or empty URL scores 0. Repeated rows count as often as they occur. With
    no URL that a rule accepts or none that one rejects, the models don't differ and URLs
    without a rule are allowed. An empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    ruled = pages.withColumn("host", host).withColumn("path", path)
    ruled = ruled.withColumn("match", match_rule(F.col("host"), F.col("path"), rules))
    ruled = staged(ruled.withColumn("url_row", F.monotonically_increasing_id()))
    grams = ruled.select("url_row", "match.verdict", F.explode(F.pandas_udf(_grams, T.ArrayType(T.LongType()))("url")).alias("gram"))
    counts = staged(grams.groupBy("gram").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block"))))
    learned = all(counts.agg(F.sum("allow"), F.sum("block")).first())
    if learned:
        units = F.round(F.col("ratio") / SCORE_UNIT).cast("long")
        # Spark takes the exploded grams for as small as their URLs; without the hint it may broadcast them.
        scores = (grams.select("url_row", "gram").hint("merge").join(_log_ratios(counts).select("gram", units.alias("units")), "gram")
                  .groupBy("url_row").agg((F.sum("units") * SCORE_UNIT / F.count("*")).alias("score")))
        scored = staged(ruled.join(scores, "url_row", "left").fillna(0.0, ["score"]))
    else:
        scored = ruled.withColumn("score", F.lit(0.0))
    spread = {r.verdict: r for r in scored.where("match is not null").groupBy(F.col("match.verdict").alias("verdict"))
              .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).collect()}
    threshold = 0.0
    if learned:
        a, b = spread["allow"], spread["block"]
        # As many standard deviations from one mean as from the other.
        threshold = (a.mean * (b.sd + 1e-9) + b.mean * (a.sd + 1e-9)) / (a.sd + b.sd + 2e-9)
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select(*pages.columns, "host", "path", F.col("match.rule").alias("rule"), "score",
                         F.coalesce("match.verdict", judged).alias("verdict"))


def filtered_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    judged = filter_urls(read_table(spark, source_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
