"""Idempotent per-batch change logs for streaming outputs, with compaction.

Each micro-batch writes what it has to say about its keys to ``path/batch_id=N`` by
overwriting that folder, so a batch replayed after a restart replaces its own output instead
of adding a copy. The current table has one row per key: that of the latest batch
(:func:`latest`), for aggregations that emit changed totals, or the smallest
(:func:`smallest`), for batches that each know only their own rows.

To keep reads cheap on a long-running stream, :func:`compact` folds every logged batch
up to some id into a snapshot ``path/_snapshots/upto=N`` (a new folder, never an
overwrite); reads then combine the latest snapshot with only the batches after it,
which partition pruning on ``batch_id`` selects without listing the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOTS = "_snapshots"
_UPTO = "upto="


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def latest(values: Sequence[str]) -> Column:
    return F.max(F.struct("batch_id", *values))


def smallest(values: Sequence[str]) -> Column:
    return F.min(F.struct(*values, "batch_id"))


def _list(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(conf)
    return [
        st.getPath().getName()
        for st in (fs.globStatus(p) or [])
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    names = _list(spark, f"{path.rstrip('/')}/{_SNAPSHOTS}/{_UPTO}*")
    ids = [int(n[len(_UPTO):]) for n in names if n[len(_UPTO):].isdigit()]
    return max(ids) if ids else None


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])


def current_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], pick: Callable = latest) -> DataFrame:
    """One row per key: the latest snapshot plus the batches logged after it, reduced
    with one aggregation (partial per task)."""
    full = _with_batch(schema)
    upto = _latest_snapshot(spark, path)
    if _list(spark, f"{path.rstrip('/')}/batch_id=*"):
        log = spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")
    else:
        log = spark.createDataFrame([], full)
    if upto is not None:
        log = log.filter(F.col("batch_id") > F.lit(upto)).unionByName(
            spark.read.schema(full).parquet(f"{path.rstrip('/')}/{_SNAPSHOTS}/{_UPTO}{upto}")
        )
    values = [f.name for f in schema.fields if f.name not in keys]
    return log.groupBy(*keys).agg(pick(values).alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], pick: Callable = latest) -> int | None:
    """Fold all logged batches into a new snapshot; returns the last batch id it covers."""
    names = _list(spark, f"{path.rstrip('/')}/batch_id=*")
    ids = [int(n.split("=", 1)[1]) for n in names if n.split("=", 1)[1].isdigit()]
    if not ids:
        return None
    upto = max(ids)
    if upto == _latest_snapshot(spark, path):
        return upto
    full = _with_batch(schema)
    log = spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/batch_id=*")
    prior = _latest_snapshot(spark, path)
    if prior is not None:
        log = log.filter(F.col("batch_id") > F.lit(prior)).unionByName(
            spark.read.schema(full).parquet(f"{path.rstrip('/')}/{_SNAPSHOTS}/{_UPTO}{prior}")
        )
    log = log.filter(F.col("batch_id") <= F.lit(upto))
    values = [f.name for f in schema.fields if f.name not in keys]
    folded = log.groupBy(*keys).agg(pick(values).alias("_l")).select(
        *keys, *[F.col(f"_l.{v}").alias(v) for v in values], F.col("_l.batch_id").alias("batch_id")
    )
    folded.select(*full.fieldNames()).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{_SNAPSHOTS}/{_UPTO}{upto}")
    return upto
