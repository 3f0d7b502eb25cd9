"""Text standardisation as native Column expressions (no Python UDF).

Extract lines arrive with padding (spaces, tabs, no-break spaces, long runs of
blanks), random letter case and several spellings of "missing". These helpers
turn them into one canonical spelling per value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that mean "no value" in the extracts; compared exactly, before stripping.
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "nan", "NaN", "None")

# Every code point with the Unicode White_Space property, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c) -> Column:
    """True when the raw value is null or one of the missing-value spellings."""
    c = as_col(c)
    return c.isNull() | c.isin(*NULL_TOKENS)


def null_tokens_to_null(c) -> Column:
    """Null for null and for the missing-value spellings, the raw value otherwise."""
    c = as_col(c)
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _is_visible_ascii(c: Column) -> Column:
    """True when the text's first character is one of ``!`` to ``~``; texts compare byte by byte."""
    return (c >= "!") & (c < "\x7f")


def strip(c) -> Column:
    """Remove Unicode white space at both ends (plain trim only removes spaces).

    Most values have none, which a look at both ends tells faster than ``btrim`` does.
    """
    c = as_col(c)
    unpadded = _is_visible_ascii(c) & _is_visible_ascii(F.substring(c, -1, 1))
    return F.when(unpadded, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def is_padded(c) -> Column:
    """True for a non-null value that starts or ends with white space."""
    return strip(c) != as_col(c)


# U+FFFF is a Unicode noncharacter: it never occurs in valid text, so it can mark
# the word breaks inserted by title_case and be removed again afterwards.
_BREAK = "\uffff"

# Words of basic letters with single spaces between them, in any case and in title case.
_PLAIN_WORDS = r"^[A-Za-z]+(?: [A-Za-z]+)*\z"
_TITLED_WORDS = r"^[A-Z][a-z]*(?: [A-Z][a-z]*)*\z"


def title_case(c) -> Column:
    """Lower-case, then upper-case every letter at the start or after a non-letter.

    'self-employed' -> 'Self-Employed', "o'brien" -> "O'Brien", '3rd st' -> '3Rd St'.
    Spark's initcap only capitalises after a space, so a marked space is put after
    every other non-letter, initcap runs, and the marked spaces are removed: three
    native string functions, no per-row lambda. Plain words need initcap alone.
    """
    c = as_col(c)
    spaced = F.regexp_replace(F.lower(c), r"([^\p{L} ])", "$1" + _BREAK + " ")
    marked = F.replace(F.initcap(spaced), F.lit(_BREAK + " "), F.lit(""))
    return F.when(c.rlike(_PLAIN_WORDS), F.initcap(c)).otherwise(marked)


def clean_title(c, default: str | None = None) -> Column:
    """Missing spellings -> null (or ``default``), then strip and title case.

    A value that is in title case already stays as it is, without the work.
    """
    c = as_col(c)
    missing = F.lit(None).cast("string") if default is None else title_case(strip(F.lit(default)))
    # Of the missing spellings only this one looks like a title.
    titled = c.rlike(_TITLED_WORDS) & (c != "None")
    return F.when(titled, c).when(is_null_token(c), missing).otherwise(title_case(strip(c)))


def with_clean_titles(df: DataFrame, defaults: dict[str, str | None]) -> DataFrame:
    """``df`` with :func:`clean_title` applied to the columns named in ``defaults``.

    Spark runs a lambda apart from the code that it makes for the rest of a stage. With the rule
    written out for each column, that code and a report's own steps can exceed 8,000 bytes, which the
    JVM never compiles, and every row then takes several times as long.
    """
    titles = df.withColumn("_titles", F.transform(F.array(*defaults), lambda c: clean_title(c)))
    missing = {c: clean_title(F.lit(default)) for c, default in defaults.items() if default is not None}
    return titles.withColumns({
        c: F.coalesce(F.col("_titles")[i], missing[c]) if c in missing else F.col("_titles")[i] for i, c in enumerate(defaults)
    }).drop("_titles")


def clean_upper(c) -> Column:
    """Missing spellings -> null, then strip and upper case."""
    c = as_col(c)
    return F.when(~is_null_token(c), F.upper(strip(c)))
