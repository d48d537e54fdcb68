"""Small building blocks for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it.

    Inside array functions Spark would otherwise compute it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def run_starts(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Positions at which a new run of equal elements starts in a sorted array (a plain column
    or a variable bound by ``let``)."""
    positions = F.when(F.size(ordered) > 0, F.sequence(F.lit(0), F.size(ordered) - 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.filter(positions, lambda i: (i == 0) | ~same(F.get(ordered, i), F.get(ordered, i - 1)))
