"""Strict parsing of the date formats found in the extracts.

Each accepted layout is matched by a pattern first and then converted with
``try_cast``/``try_to_date``, so impossible days (31/02/2025), hour 24
or second 60 give null instead of rolling over, and no session time zone is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, null_tokens_to_null, strip

# Accepted layouts of a payment time, tried in this order.
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"  # yyyy-MM-dd HH:mm:ss
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"  # dd/MM/yyyy HH:mm
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"  # yyyy-MM-dd, meaning midnight


def _at(s: Column, pos: int, length: int) -> Column:
    """Integer at a fixed position (the layout was already matched by its pattern)."""
    return F.substring(s, pos, length).try_cast("int")


def _slash_as_iso(s: Column, month: int, day: int) -> Column:
    """The slash layout in ISO order; ``month`` and ``day`` are the positions of the two."""
    return F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, month, 2), F.lit("-"), F.substring(s, day, 2),
                    F.substring(s, 11, 6), F.lit(":00"))


def parse_iso_datetime(s: Column) -> Column:
    return F.when(s.rlike(ISO_DATETIME), s).try_cast("timestamp_ntz")


def parse_day_first(s: Column) -> Column:
    return F.when(s.rlike(DAY_FIRST), _slash_as_iso(s, month=4, day=1)).try_cast("timestamp_ntz")


def parse_month_first(s: Column) -> Column:
    """The same layout read month first (mm/dd/yyyy HH:mm), for compatibility checks."""
    return F.when(s.rlike(DAY_FIRST), _slash_as_iso(s, month=1, day=4)).try_cast("timestamp_ntz")


def parse_iso_date_midnight(s: Column) -> Column:
    return F.when(s.rlike(ISO_DATE), s).try_cast("timestamp_ntz")


def parse_payment_time(c, date_order: str = "day_first") -> Column:
    """Raw payment time text -> timestamp_ntz, null when unusable.

    Accepts ``yyyy-MM-dd HH:mm:ss``, ``dd/MM/yyyy HH:mm`` and ``yyyy-MM-dd``
    (midnight). ``date_order="month_first"`` reads the slash layout as mm/dd/yyyy.
    """
    return payment_time(strip(null_tokens_to_null(c)), date_order)


def payment_time(c, date_order: str = "day_first") -> Column:
    """:func:`parse_payment_time` for text without white space around it."""
    s = as_col(c)
    slash = parse_day_first(s) if date_order == "day_first" else parse_month_first(s)
    return F.coalesce(parse_iso_datetime(s), slash, parse_iso_date_midnight(s))


def parse_iso_day(c) -> Column:
    """Raw day text -> date, only for a valid calendar day written exactly yyyy-MM-dd."""
    s = strip(null_tokens_to_null(c))
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def date_format_class(c) -> Column:
    """Which layout a raw payment time is written in.

    One of 'iso_datetime', 'day_first', 'iso_date', 'missing', 'unparseable'.
    """
    raw = as_col(c)
    s = strip(null_tokens_to_null(raw))
    return (
        F.when(s.isNull(), F.lit("missing"))
        .when(parse_iso_datetime(s).isNotNull(), F.lit("iso_datetime"))
        .when(parse_day_first(s).isNotNull(), F.lit("day_first"))
        .when(parse_iso_date_midnight(s).isNotNull(), F.lit("iso_date"))
        .otherwise(F.lit("unparseable"))
    )


def day_first_is_ambiguous(c) -> Column:
    """For a day-first time: True when its day is 12 or less (a month-first reader would misplace it)."""
    s = strip(null_tokens_to_null(as_col(c)))
    return _at(s, 1, 2) <= 12


def month_text(ts) -> Column:
    """'yyyy-MM' of a timestamp: the month key used by every monthly report."""
    return F.date_format(as_col(ts), "yyyy-MM")
