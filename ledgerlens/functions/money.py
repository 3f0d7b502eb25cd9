"""Money parsing, the three rounding rules, and Indian currency text.

Money is kept as DECIMAL(18,2) inside the tables so sums are exact and do not
depend on partition order; reports convert to DOUBLE only at the very end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY
from .text import as_col, null_tokens_to_null, strip

# Plain decimal text: optional sign, digits with an optional fraction. No exponent,
# no 'Infinity'. A value that doesn't fit DECIMAL(18,2) fails the cast to money.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_amount(c) -> Column:
    """Raw amount text -> double; null for missing spellings and non-decimal text."""
    return amount_value(strip(null_tokens_to_null(c)))


def amount_value(c) -> Column:
    """:func:`parse_amount` for text without white space around it."""
    s = as_col(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def round_cents_half_even(x) -> Column:
    """Cleaning rule: rint(x * 100) / 100 in double precision, stored as DECIMAL(18,2).

    2.675 -> 2.68, 1.005 -> 1.00, 0.125 -> 0.12, 0.004 -> 0.00.
    """
    return (F.rint(as_col(x) * 100) / 100).cast(MONEY)


def money_half_up(x, scale: int = 2) -> Column:
    """Report rule: round half up (exact on decimals), returned as double."""
    return F.round(as_col(x), scale).cast("double")


def money_half_even(x, scale: int = 2) -> Column:
    """Dashboard rule: round to nearest, ties to even, returned as double."""
    return F.bround(as_col(x), scale).cast("double")


def exact_mean(total, count) -> Column:
    """sum / count as a decimal with 12 fraction digits (null when count is 0).

    Dividing the exact DECIMAL sum avoids the intermediate 6-digit rounding of AVG.
    """
    return F.try_divide(as_col(total), as_col(count).cast("decimal(20,0)"))


def pct(part, whole) -> Column:
    """100 * part / whole as a double, null when whole is 0."""
    return F.try_divide(as_col(part).cast("double") * F.lit(100.0), as_col(whole).cast("double"))


def _two_decimals(v: Column) -> Column:
    """Exactly two decimals without thousands separators (DecimalFormat '0.00')."""
    return F.call_function("format_number", v, F.lit("0.00"))


def inr_text(amount) -> Column:
    """Indian currency notation used on the dashboard.

    |v| >= 1 crore (10,000,000): '₹X.XX Cr'; |v| >= 1 lakh (100,000): '₹X.XX Lakh';
    else '₹' with the whole rupees grouped by thousands. Null gives '₹0'. Rounding is
    to nearest from the exact binary double, ties to even (format_number's rule).
    """
    v = as_col(amount).cast("double")
    av = F.abs(v)
    return (
        F.when(v.isNull(), F.lit("₹0"))
        .when(av >= 10_000_000, F.concat(F.lit("₹"), _two_decimals(v / 10_000_000), F.lit(" Cr")))
        .when(av >= 100_000, F.concat(F.lit("₹"), _two_decimals(v / 100_000), F.lit(" Lakh")))
        .otherwise(F.concat(F.lit("₹"), F.format_number(v, 0)))
    )
