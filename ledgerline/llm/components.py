"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with links ``(a, b)``, as rows ``(node, component)``.

    ``component`` is the component's smallest node; nodes without links are absent. Every round
    first links each node's larger neighbours to its smallest one, then its smaller neighbours,
    until every component is a star around its smallest node. The rounds grow with the logarithm
    of the longest path. A node with very many neighbours is only ever aggregated (a minimum,
    with a partial step in every task) and joined, never gathered.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, seen = written(stars, "links"), None
    while True:
        mark = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == seen or not mark[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        seen = mark
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        stars = written(
            small.select("a", F.col("least").alias("b"))
            .union(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
