"""Small summaries stored per staged day, which answer questions about any days without their rows.

A later day only adds its own summaries. Each is a mergeable sketch of bounded size, so what is read to
answer a question depends on the number of days, not of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import NONE_TEXT

# 2**16 hashes kept per day and currency: a relative standard error of 0.4%.
ID_SKETCH_SIZE_LOG2 = 16
# Values kept per level: ranks are off by about 0.2% of the number of amounts.
USD_SKETCH_SIZE = 1600


def store_id_sketches(staged: DataFrame, path: str) -> None:
    """Write a sketch of the distinct sale ids of every staged day and currency."""
    ids = staged.where(F.col("id_transaccion") != NONE_TEXT)
    sketch = F.theta_sketch_agg("id_transaccion", ID_SKETCH_SIZE_LOG2).alias("ids")
    ids.groupBy("moneda_origen", "proc_date").agg(sketch).write.partitionBy("proc_date").parquet(path)


def id_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Estimates of the ids that each pair of stored days shares, per currency.

    ``overlap`` is the shared part of the day with fewer ids; near 1 for a file staged again.
    """
    stored = spark.read.schema("moneda_origen string, ids binary, proc_date string").parquet(path)
    # The union of a sketch with itself cuts it to its size, whatever order the ids came in.
    days = stored.withColumn("ids", F.theta_union("ids", "ids", ID_SKETCH_SIZE_LOG2)).withColumn("n", F.theta_sketch_estimate("ids"))
    one, other = (days.select("moneda_origen", *(F.col(c).alias(f"{c}_{side}") for c in ("proc_date", "ids", "n"))) for side in ("a", "b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("ids_a", "ids_b"))
    pairs = one.join(other, "moneda_origen").where("proc_date_a < proc_date_b").withColumn("shared_ids", shared)
    return pairs.select(
        "moneda_origen", F.col("proc_date_a").alias("day_a"), F.col("proc_date_b").alias("day_b"), F.col("n_a").alias("ids_a"), F.col("n_b").alias("ids_b"),
        "shared_ids", (F.col("shared_ids") / F.least("n_a", "n_b")).alias("overlap"),
    )


def store_usd_sketches(days: DataFrame, gold: DataFrame, path: str) -> None:
    """Write a sketch of the US-dollar amounts of every day and city, NaN left out. A day of ``days``
    without any amount is stored too, with a null city."""
    sketches = gold.where(~F.isnan("monto_usd")).groupBy("proc_date", "ciudad").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("monto_usd", USD_SKETCH_SIZE).alias("amounts")
    )
    days.join(sketches, "proc_date", "left").write.partitionBy("proc_date").parquet(path)


def usd_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile per city for every period of stored days.

    A period's sketch is the one of the period that ends a day earlier, merged with one more day.
    """
    stored = spark.read.schema("ciudad string, n bigint, amounts binary, proc_date string").parquet(path)
    # Every day for every city, as a period may end on a day without sales there.
    days = stored.agg(F.array_sort(F.collect_set("proc_date"))).first()[0] or []
    cities = stored.where("ciudad IS NOT NULL").select("ciudad").distinct()
    calendar = cities.withColumn("to_day", F.explode(F.lit(days).cast("array<string>")))
    found = calendar.join(stored.withColumnRenamed("proc_date", "to_day"), ["ciudad", "to_day"], "left")
    starts = found.withColumn("from_day", F.explode(F.filter(F.lit(days).cast("array<string>"), lambda day: day <= F.col("to_day"))))
    so_far = Window.partitionBy("ciudad", "from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, 0)
    periods = starts.select(
        "from_day", "to_day", "ciudad", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("n"),
        F.kll_merge_agg_double("amounts", USD_SKETCH_SIZE).over(so_far).alias("amounts"),
    ).where("n > 0")
    at = lambda p: F.kll_sketch_get_quantile_double("amounts", F.lit(p))
    return periods.select("from_day", "to_day", "ciudad", "n", at(0.5).alias("p50"), at(0.9).alias("p90"))
