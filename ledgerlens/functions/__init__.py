"""Column-level rules shared by every job: text, dates, money and segments."""

from . import dates, money, segments, text

__all__ = ["dates", "money", "segments", "text"]
