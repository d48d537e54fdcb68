"""Continuous curation and running rejection counts over a stream of staged rows.

Gold keeps one valid row per (day, id): the smallest by the pinned survivor order. Every
micro-batch logs the smallest of its own rows per key, priced against the static rate table,
and reading takes the smallest over all batches. So rows may arrive in any order, however
late, and once all have arrived gold equals the batch curation of every day; no state grows
with the number of keys. Dead letters are appended through a file sink.

Rejection counts are a streaming count per (day, reason) in update mode; counts only grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.contract import annotate_contract
from ledgerline.operators.curate import SURVIVOR_ORDER, gold_projection, keep_first_per_id, price_in_usd, valid_rows
from ledgerline.schemas import ERRORS_DIR, STAGING_COLUMNS, STAGING_SCHEMA_WITH_DAY
from ledgerline.sources.layers import layer_dir
from ledgerline.streaming.changelog import compact, current_table, smallest, write_batch
from pyspark.sql import types as T

GOLD_CHANGES = "gold_changes"
REJECTION_COUNT_CHANGES = "rejection_count_changes"
GOLD_KEYS = ("proc_date", "id_transaccion")
SURVIVOR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in (*GOLD_KEYS, *SURVIVOR_ORDER[:-1])]
    + [T.StructField(c, T.DoubleType(), True) for c in (SURVIVOR_ORDER[-1], "monto_usd")]
)
REJECTION_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("proc_date", T.StringType(), True),
        T.StructField("motivo_rechazo", T.StringType(), True),
        T.StructField("rejected_rows", T.LongType(), True),
    ]
)


def read_staged_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged rows (six strings and ``proc_date``) as a file stream."""
    reader = spark.readStream.schema(STAGING_SCHEMA_WITH_DAY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")


def start_curation_stream(
    staged: DataFrame,
    rates: DataFrame,
    root: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the gold and dead-letter queries, both without state."""
    ck = checkpoint_root.rstrip("/")
    annotated = annotate_contract(staged.select(*STAGING_COLUMNS, "proc_date"))
    changes = f"{root.rstrip('/')}/{GOLD_CHANGES}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        priced = price_in_usd(keep_first_per_id(batch, by=("proc_date",)), rates)
        write_batch(priced.withColumn("batch_id", F.lit(batch_id).cast("bigint")), changes, batch_id)

    gold_q = _trigger(
        valid_rows(annotated, keep=("proc_date",)).writeStream.foreachBatch(publish).option("checkpointLocation", f"{ck}/gold"),
        available_now,
        processing_time,
    ).start()
    letters = annotated.filter(~F.col("valido")).select(
        F.struct(*[F.col(c) for c in STAGING_COLUMNS]).alias("raw_record"), "motivo_rechazo", "proc_date"
    )
    errors_q = _trigger(
        letters.writeStream.format("json")
        .outputMode("append")
        .option("ignoreNullFields", False)
        .partitionBy("proc_date")
        .option("checkpointLocation", f"{ck}/errors"),
        available_now,
        processing_time,
    ).start(layer_dir(root, ERRORS_DIR))
    return [gold_q, errors_q]


def current_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold as the curation stream has published it so far: one row per (day, id)."""
    rows = current_table(spark, f"{root.rstrip('/')}/{GOLD_CHANGES}", SURVIVOR_SCHEMA, GOLD_KEYS, smallest)
    return gold_projection(rows, keep=("proc_date",))


def start_rejection_count_stream(
    staged: DataFrame,
    root: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the running count of dead letters per (day, reason)."""
    counts = (
        annotate_contract(staged.select(*STAGING_COLUMNS, "proc_date"))
        .filter(~F.col("valido"))
        .groupBy("proc_date", "motivo_rechazo")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    changes = f"{root.rstrip('/')}/{REJECTION_COUNT_CHANGES}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), changes, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", f"{checkpoint_root.rstrip('/')}/rejection_counts"
    )
    return _trigger(writer, available_now, processing_time).start()


def current_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    return current_table(
        spark, f"{root.rstrip('/')}/{REJECTION_COUNT_CHANGES}", REJECTION_COUNT_SCHEMA, ["proc_date", "motivo_rechazo"]
    )


def compact_gold(spark: SparkSession, root: str) -> int | None:
    """Fold the gold change log into a snapshot, so later reads only add newer batches."""
    return compact(spark, f"{root.rstrip('/')}/{GOLD_CHANGES}", SURVIVOR_SCHEMA, GOLD_KEYS, smallest)


def compact_rejection_counts(spark: SparkSession, root: str) -> int | None:
    return compact(spark, f"{root.rstrip('/')}/{REJECTION_COUNT_CHANGES}", REJECTION_COUNT_SCHEMA, ["proc_date", "motivo_rechazo"])
