"""The history of every curated sale: its versions, each with the days for which it was valid.

Sales are sent again on later days, sometimes with other values. The stored table has one row per
version and also lists the days on which the version was seen. These days make the history
independent of the order in which days are merged: a day that arrives late may split a version, and a
day curated again first takes back all that it said before.

Each merge writes a new numbered snapshot and never touches the one it reads, so a failed merge
leaves the previous history in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.schemas import GOLD_COLUMNS

VALUES = GOLD_COLUMNS[1:]
HISTORY_SCHEMA = (
    "id_transaccion string, ciudad string, monto_usd double, fecha_compras string, "
    "valid_from string, valid_to string, is_current boolean, seen_on array<string>"
)
_PREFIX = "version="


def snapshot_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Numbers of the complete snapshots under ``table_root`` (listed, no file opened)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{table_root.rstrip('/')}/{_PREFIX}*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(status.getPath().getParent().getName()[len(_PREFIX) :]) for status in found)


def read_history(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest snapshot of the history (empty when none exists yet)."""
    versions = snapshot_versions(spark, table_root)
    if not versions:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{table_root.rstrip('/')}/{_PREFIX}{versions[-1]}")


def versions_of(sightings: DataFrame) -> DataFrame:
    """Versions of gold rows ``(id_transaccion, values, proc_date)``, one row per id and day.

    A version starts where the values differ from those of the id's day before (NaN equals NaN); values
    that return after a change start a new one. An id has at most one row a day, so even the id that
    sales without one share is a small group.
    """
    by_day = Window.partitionBy("id_transaccion").orderBy("proc_date")
    values = F.struct(*VALUES)
    starts = F.lag(values).over(by_day).isNull() | ~values.eqNullSafe(F.lag(values).over(by_day))
    numbered = sightings.withColumn("_starts", starts.cast("int")).withColumn("_version", F.sum("_starts").over(by_day))
    versions = numbered.groupBy("id_transaccion", "_version").agg(
        *(F.first(c).alias(c) for c in VALUES), F.min("proc_date").alias("valid_from"), F.array_sort(F.collect_list("proc_date")).alias("seen_on")
    )
    until = F.lead("valid_from").over(Window.partitionBy("id_transaccion").orderBy("valid_from"))
    return versions.withColumn("valid_to", until).select(
        "id_transaccion", *VALUES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "seen_on"
    )


def merge_days(spark: SparkSession, table_root: str, gold: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Merge the gold of some days (with ``proc_date``) into the stored history; returns it.

    Whatever the history knew of these days is replaced. ``days`` names them if a day's gold may be
    empty; by default they are those of ``gold``. Days may come in any order, and merging one twice
    changes nothing.
    """
    incoming = gold.select(*GOLD_COLUMNS, "proc_date")
    merged = incoming.select("proc_date").distinct()
    if days is not None:
        merged = merged.union(spark.createDataFrame([(d,) for d in days], "proc_date string")).distinct()
    known = read_history(spark, table_root).select(*GOLD_COLUMNS, F.explode("seen_on").alias("proc_date"))
    kept = known.join(merged, "proc_date", "left_anti").select(*incoming.columns)
    following = max(snapshot_versions(spark, table_root), default=0) + 1
    versions_of(kept.union(incoming)).write.parquet(f"{table_root.rstrip('/')}/{_PREFIX}{following}")
    return read_history(spark, table_root)


def current_sales(history: DataFrame) -> DataFrame:
    """The current table: each id's gold row of the latest day that has it."""
    return history.where("is_current").select(*GOLD_COLUMNS, F.array_max("seen_on").alias("proc_date"))


# Independent DuckDB formulation over a table ``gold`` of all days' gold.
VERSIONS_SQL = """
WITH marked AS (
  SELECT *, row(ciudad, monto_usd, fecha_compras) IS DISTINCT FROM lag(row(ciudad, monto_usd, fecha_compras)) OVER w AS starts
  FROM gold WINDOW w AS (PARTITION BY id_transaccion ORDER BY proc_date))
SELECT id_transaccion, ciudad, monto_usd, fecha_compras, proc_date AS valid_from,
       lead(proc_date) OVER (PARTITION BY id_transaccion ORDER BY proc_date) AS valid_to, valid_to IS NULL AS is_current
FROM marked WHERE starts
"""
