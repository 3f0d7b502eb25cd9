"""The rule-based customer segment as one CASE expression."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col

HIGH_VALUE = "High Value"
REGULAR = "Regular"
LOW_ACTIVITY = "Low Activity"
INACTIVE = "Inactive"

# Fixed business order of the segments in every summary.
SEGMENT_ORDER = (HIGH_VALUE, REGULAR, LOW_ACTIVITY, INACTIVE)


@dataclass(frozen=True)
class SegmentRule:
    """Thresholds of the segment rule; the defaults are the bank's published ones."""

    high_value_spend: float = 40000
    high_value_frequency: int = 5
    regular_spend: float = 5000
    regular_frequency: int = 3


DEFAULT_RULE = SegmentRule()


def segment_of(spend, frequency, rule: SegmentRule = DEFAULT_RULE) -> Column:
    """First matching rule on the rounded successful spend and frequency.

    frequency = 0 or spend = 0 -> Inactive; spend >= 40000 and frequency >= 5 ->
    High Value; spend >= 5000 or frequency >= 3 -> Regular; else Low Activity.
    """
    s, f = as_col(spend), as_col(frequency)
    return (
        F.when((f == 0) | (s == 0), F.lit(INACTIVE))
        .when((s >= rule.high_value_spend) & (f >= rule.high_value_frequency), F.lit(HIGH_VALUE))
        .when((s >= rule.regular_spend) | (f >= rule.regular_frequency), F.lit(REGULAR))
        .otherwise(F.lit(LOW_ACTIVITY))
    )


def segment_position(segment) -> Column:
    """1..4 in the fixed business order, for sorting."""
    c = as_col(segment)
    expr = F.when(c == SEGMENT_ORDER[0], F.lit(1))
    for i, name in enumerate(SEGMENT_ORDER[1:], start=2):
        expr = expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(len(SEGMENT_ORDER) + 1))
