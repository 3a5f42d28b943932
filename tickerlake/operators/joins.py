"""Joins to small dimension tables with a checked broadcast.

Per-ticker tables (watchlist, profiles) grow with the number of tickers, not
with the ticks.  Their row count is checked first (a count over a stored
table is answered from file metadata); at or below ``max_rows`` the table is
broadcast, so the large side is never shuffled.  Above it the join is left to
a shuffled join, where adaptive execution splits a hot ticker's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table broadcast to every task (rows).
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` broadcast when its checked
    row count is at most ``max_rows``."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
