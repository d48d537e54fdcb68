"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only when its row count is checked to be small.

    The count runs on the lookup side alone (a rate table has one row per currency). Past
    the bound the table is returned unmarked, so the planner falls back to a shuffled join
    on the key instead of shipping an unbounded table to every executor.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
