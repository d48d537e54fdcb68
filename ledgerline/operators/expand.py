"""Turn counted rows back into that many rows, spreading large counts over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows generated by one task for one counted row, at most.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK, number: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (the column itself is dropped). ``number`` names a column
    that numbers the repeats of each row from 1.

    A row with a huge count (a group of identical copies may hold a large share of all
    rows) is first cut into chunks of at most ``chunk`` rows; the chunk descriptors are
    spread over a fixed number of partitions by a deterministic hash, and each task then
    generates only its chunks' rows.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.filter(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk")
    ).withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * F.lit(chunk)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    repeats = spread.select(*cols, "_chunk", F.explode(F.sequence(F.lit(1), F.col("_size"))).alias("_i"))
    numbers = [(F.col("_chunk") * F.lit(chunk) + F.col("_i")).alias(number)] if number else []
    return repeats.select(*cols, *numbers)
