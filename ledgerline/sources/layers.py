"""The day-partitioned layers under a data root: staging, gold, dead letters, quarantine.

Layout (Hive-style, the day is in the path and not in the rows)::

    ROOT/psa/proc_date=D/part-*.parquet        staging, six strings
    ROOT/gold/proc_date=D/part-*.parquet       curated sales
    ROOT/errors/proc_date=D/part-*.json        dead letters, JSON Lines
    ROOT/quarantine/proc_date=D/part-*.json    structurally broken feed lines
    ROOT/_runs/proc_date=D/part-*.json         outcome of each day's run

A day is replaced when the job that writes it commits, even by empty output; a failed job
changes nothing, and every other day stays untouched. A day is read from its own
directory too, so a day that was never written fails the read instead of returning
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import (
    DEAD_LETTER_SCHEMA,
    ERRORS_DIR,
    GOLD_DIR,
    GOLD_SCHEMA,
    QUARANTINE_DIR,
    QUARANTINE_SCHEMA,
    STAGING_DIR,
    STAGING_SCHEMA,
)

LAYER_FORMATS = {STAGING_DIR: "parquet", GOLD_DIR: "parquet", ERRORS_DIR: "json", QUARANTINE_DIR: "json"}
LAYER_SCHEMAS = {
    STAGING_DIR: STAGING_SCHEMA,
    GOLD_DIR: GOLD_SCHEMA,
    ERRORS_DIR: DEAD_LETTER_SCHEMA,
    QUARANTINE_DIR: QUARANTINE_SCHEMA,
}


def layer_dir(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def partition_dir(root: str, layer: str, day: str) -> str:
    return f"{layer_dir(root, layer)}/proc_date={day}"


def _writer(df: DataFrame, layer: str):
    w = df.write.mode("overwrite").format(LAYER_FORMATS[layer])
    if LAYER_FORMATS[layer] == "json":
        return w.option("ignoreNullFields", False).option("encoding", "UTF-8")
    # A filter on one sale id then skips the row groups that don't hold it. Filters are as large as a
    # row group's ids need.
    return w.option("parquet.bloom.filter.enabled#id_transaccion", True).option("parquet.bloom.filter.adaptive.enabled", True)


def replace_partition(df: DataFrame, root: str, layer: str, day: str) -> str:
    """Write ``df`` as the whole content of one day of one layer, replacing what was there.

    The new files are swapped in when the job commits, so a failing job leaves the day as it
    was. An empty ``df`` leaves an empty but readable day; other days are never touched.
    """
    path = partition_dir(root, layer, day)
    cols = [f.name for f in LAYER_SCHEMAS[layer].fields]
    seen = Observation()
    rows = df.select(*cols).observe(seen, F.count(F.lit(1)).alias("rows")).withColumn("proc_date", F.lit(day))
    _writer(rows, layer).option("partitionOverwriteMode", "dynamic").partitionBy("proc_date").save(layer_dir(root, layer))
    if not seen.get["rows"]:
        _writer(df.sparkSession.createDataFrame([], LAYER_SCHEMAS[layer]), layer).save(path)
    return path


def replace_days(df: DataFrame, root: str, layer: str, extra: tuple[str, ...] = ()) -> str:
    """Write a multi-day frame (with ``proc_date``) into a layer in one job, with the layer's columns
    and those named in ``extra``.

    Only the days present in ``df`` are replaced, and they are swapped in when the job
    commits, so a failing job leaves every day as it was.
    """
    path = layer_dir(root, layer)
    cols = [f.name for f in LAYER_SCHEMAS[layer].fields] + [*extra, "proc_date"]
    # Each task writes few days (few files per day); adaptive execution splits a day larger than a
    # task over several tasks by the sizes it sees, without a pass over the input to sample it.
    balanced = df.select(*cols).hint("rebalance", "proc_date")
    (
        _writer(balanced, layer)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("proc_date")
        .save(path)
    )
    return path


def read_partition(spark: SparkSession, root: str, layer: str, day: str) -> DataFrame:
    """All shards of exactly one day of a layer; fails when that day does not exist."""
    return spark.read.schema(LAYER_SCHEMAS[layer]).format(LAYER_FORMATS[layer]).load(partition_dir(root, layer, day))


def read_layer(spark: SparkSession, root: str, layer: str, extra: tuple[T.StructField, ...] = ()) -> DataFrame:
    """Every day of a layer, with ``proc_date`` as text, and ``extra`` columns written with it."""
    schema = T.StructType([*LAYER_SCHEMAS[layer].fields, *extra, T.StructField("proc_date", T.StringType(), True)])
    return spark.read.schema(schema).format(LAYER_FORMATS[layer]).load(layer_dir(root, layer))


def read_staging_day(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The six staged strings of one day, nulls kept; fails when the day was never staged."""
    return read_partition(spark, root, STAGING_DIR, day)
