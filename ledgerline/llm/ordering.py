"""Numbering the rows of groups that may be larger than a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import written


def numbered(rows: DataFrame, keys: list[str], order: list[str], *keep: Column | str) -> DataFrame:
    """Number the rows of every combination of ``keys`` from 1, as ``position``, in ascending order (nulls first).

    Returns the keys, ``position`` and the columns ``keep``. Rows are dealt out by key and order, so a
    key with very many rows spans several tasks; each task's rows are then moved up by the rows that
    the key has in the tasks before.
    """
    dealt = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).withColumn("_at", F.monotonically_increasing_id())
    dealt = written(dealt.select(*keys, "_at", F.shiftright("_at", 33).alias("_task"), *keep), "ordered")
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    shares = dealt.groupBy(*keys, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    shares = shares.select(*keys, "_task", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    joined = dealt.join(shares, [*keys, "_task"]).withColumn("position", F.col("_at") + F.col("_shift"))
    return joined.drop("_at", "_task", "_shift")
