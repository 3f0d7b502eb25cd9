"""Column-wise suffix ordering of many aligned texts, with common prefixes.

Texts enter one symbol per round, from their last column to their first. A round puts the
new symbols into the order of the suffixes behind them (that row of symbols is the round's
share of the collection's Burrows-Wheeler transform), sorts them stably, which orders the
longer suffixes, and updates the common prefix of neighbours from the round before. One
round touches each text once, so the work is linear in the number of symbols.
"""

from __future__ import annotations

import numpy as np

#: Fills columns outside a text; the byte never occurs in UTF-8.
GAP = 0xFF


def shared_starts(columns: np.ndarray, length: int) -> np.ndarray:
    """Mark each ``[column, text]`` at which ``length`` symbols begin that another text has there too.

    ``columns`` holds one row per column and one column per text.
    """
    width, n = columns.shape
    marks = np.zeros((width, n), dtype=bool)
    order = np.arange(n)
    prefix = np.zeros(n + 1, dtype=np.int32)
    for c in range(width - 1, -1, -1):
        transform = columns[c][order]
        moved = np.argsort(transform, kind="stable")
        symbols = transform[moved]
        least = np.minimum.reduceat(prefix, moved + 1)[:-1]
        prefix = np.zeros(n + 1, dtype=np.int32)
        np.multiply(least + 1, (symbols[1:] == symbols[:-1]) & (symbols[1:] != GAP), out=prefix[1:n])
        order = order[moved]
        if c <= width - length:
            marks[c, order] = np.maximum(prefix[:-1], prefix[1:]) >= length
    return marks
