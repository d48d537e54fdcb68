"""Continuous staging: landing feeds are picked up as their files arrive.

The three feed tables are read as file streams. Each micro-batch is parsed leniently:
structurally broken lines go to the quarantine layer with their problem, every other
line and Lima row is harmonized and appended to the staging layer under its landing
day. Both outputs are file sinks, whose commit log makes every file's rows land exactly
once, also after a restart from the checkpoint. ``ingestado_at`` is the batch's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.clock import batch_ingestion_timestamp
from ledgerline.operators.harmonize import harmonize_buenos_aires, harmonize_lima, harmonize_santiago, union_feeds
from ledgerline.schemas import LIMA_TABLE_SCHEMA, LINE_TABLE_SCHEMA, QUARANTINE_DIR, STAGING_DIR
from ledgerline.sources.feeds import (
    SANTIAGO_FILE_SCHEMA,
    blank_santiago_lines,
    parse_buenos_aires_lines,
    parse_santiago_lines,
    santiago_csv_reader,
    santiago_from_csv_reader,
    usable_lines,
)
from ledgerline.sources.layers import layer_dir


def read_feed_streams(spark: SparkSession, santiago: str, buenos_aires: str, lima: str, max_files_per_trigger: int | None = None):
    """File streams of the three feed tables (line tables and Lima rows), schemas declared."""
    def stream(path: str, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    return stream(santiago, LINE_TABLE_SCHEMA), stream(buenos_aires, LINE_TABLE_SCHEMA), stream(lima, LIMA_TABLE_SCHEMA)


def staged_and_quarantined_parsed(santiago: DataFrame, buenos_aires: DataFrame, lima: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Streaming frames of staged rows (with ``proc_date``) and of quarantined lines, from
    parsed Santiago and Buenos Aires frames and the Lima rows, each with ``proc_date``."""
    ts = batch_ingestion_timestamp()
    keep = ("proc_date",)
    staged = union_feeds(
        harmonize_santiago(usable_lines(santiago), ts, keep),
        harmonize_lima(lima, ts, keep),
        harmonize_buenos_aires(usable_lines(buenos_aires), ts, keep),
    )

    def broken(df: DataFrame, feed: str) -> DataFrame:
        return df.filter(F.col("problem").isNotNull()).select(
            F.lit(feed).alias("feed"), "file_name", "line_no", "line", "problem", "proc_date"
        )

    return staged, broken(santiago, "santiago").unionByName(broken(buenos_aires, "buenos_aires"))


def staged_and_quarantined(santiago: DataFrame, buenos_aires: DataFrame, lima: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Streaming frames of staged rows and quarantined lines from the feed line tables."""
    return staged_and_quarantined_parsed(parse_santiago_lines(santiago), parse_buenos_aires_lines(buenos_aires), lima)


def read_landing_streams(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None):
    """File streams over ``landing_root/proc_date=D/``: the Santiago CSV files (header
    dropped by the reader, blank lines kept as broken ones), the Buenos Aires JSON Lines files and the Lima Parquet files,
    parsed, each row carrying the ``proc_date`` of its folder."""
    def reader(schema: str, pattern: str):
        r = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    santiago_raw = santiago_csv_reader(reader(f"{SANTIAGO_FILE_SCHEMA}, proc_date STRING", "ventas_santiago*.csv")).csv(landing_root)
    blank = blank_santiago_lines(reader("value STRING, proc_date STRING", "ventas_santiago*.csv").text(landing_root), keep=("proc_date",))
    santiago = santiago_from_csv_reader(santiago_raw, keep=("proc_date",)).unionByName(blank)
    lines = reader("value STRING, proc_date STRING", "ventas_buenos_aires*.json").text(landing_root)
    buenos_aires = parse_buenos_aires_lines(
        lines.select("proc_date", F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    )
    lima_schema = "transaction_id STRING, city STRING, local_value DOUBLE, sales_date STRING, proc_date STRING"
    lima = reader(lima_schema, "ventas_lima*.parquet").parquet(landing_root).select(
        "proc_date", F.col("_metadata.file_path").alias("file_name"), "transaction_id", "city", "local_value", "sales_date"
    )
    return santiago, buenos_aires, lima


def start_staging_stream(
    santiago: DataFrame,
    buenos_aires: DataFrame,
    lima: DataFrame,
    root: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the staging and quarantine sinks; returns both running queries.

    ``available_now`` processes what has arrived and stops; otherwise the queries keep
    polling every ``processing_time``.
    """
    return start_parsed_staging_stream(
        parse_santiago_lines(santiago), parse_buenos_aires_lines(buenos_aires), lima,
        root, checkpoint_root, available_now, processing_time,
    )


def start_landing_stream(
    spark: SparkSession,
    landing_root: str,
    root: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Stage landing files as they arrive under ``landing_root/proc_date=D/``."""
    parsed = read_landing_streams(spark, landing_root, max_files_per_trigger)
    return start_parsed_staging_stream(*parsed, root, checkpoint_root, available_now, processing_time)


def start_parsed_staging_stream(
    santiago: DataFrame,
    buenos_aires: DataFrame,
    lima: DataFrame,
    root: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start the staging and quarantine sinks over parsed feed streams."""
    staged, quarantined = staged_and_quarantined_parsed(santiago, buenos_aires, lima)

    def start(df: DataFrame, fmt: str, layer: str) -> StreamingQuery:
        w = df.writeStream.format(fmt).outputMode("append").partitionBy("proc_date")
        w = w.option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{layer}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
        return w.start(layer_dir(root, layer))

    return [start(staged, "parquet", STAGING_DIR), start(quarantined, "json", QUARANTINE_DIR)]
