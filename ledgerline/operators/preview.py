"""A quick, repeatable look at the first rows of a frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a per-partition top-n merged once, so only
    ``n`` rows per partition move, and the same rows every time."""
    return df.orderBy(*order_by).limit(n)
