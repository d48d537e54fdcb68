"""Small operators on frames built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.expand import expand_counts
from ledgerline.operators.joins import broadcast_if_bounded
from ledgerline.operators.preview import preview


def test_expand_counts_spreads_a_huge_group(spark):
    df = spark.createDataFrame([("a", 250_001), ("b", 3), ("c", 0)], "k string, n bigint")
    out = expand_counts(df, "n", chunk=100_000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 250_001, "b": 3}
    per_task = out.filter(F.col("k") == "a").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) <= 100_000 * 2 and len(per_task) >= 2


def test_broadcast_only_when_bounded(spark):
    small = spark.range(10)
    plan = spark.range(5).join(broadcast_if_bounded(small, 100), "id")._jdf.queryExecution().logical().toString()
    assert "ResolvedHint" in plan or "broadcast" in plan.lower()
    big = spark.range(1000)
    plan = spark.range(5).join(broadcast_if_bounded(big, 100), "id")._jdf.queryExecution().logical().toString()
    assert "ResolvedHint" not in plan


def test_preview_is_ordered_and_capped(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "a int, b int")
    assert [tuple(r) for r in preview(df, 3, ("a", "b")).collect()] == [(0, 0), (0, 7), (0, 14)]
