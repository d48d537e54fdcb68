"""The scheduled daily run and the backfill of a whole period.

``daily_load`` stages one landing day and then curates exactly the rows just staged.
If staging fails nothing is curated, so the day's previous gold and dead letters stay.
A rerun with the same inputs gives the same layers; a rerun after the inputs changed
leaves no trace of the earlier run for that day (each day's directories are replaced,
even by empty output); other days are never touched.

``backfill_daily_loads`` runs the daily load for every landing day in order, records
each day's outcome durably in ``root/_runs``, and carries on past a failed day. Started
again, it skips the days that succeeded and redoes those that failed or were running.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import BoundedSemaphore

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.clock import processing_date, utc_now_iso
from ledgerline.operators.curate import rate_lookup
from ledgerline.plans.curation import curate_day
from ledgerline.plans.ingest import ingest_to_staging
from ledgerline.schemas import GOLD_DIR, RUNS_DIR
from ledgerline.sources.layers import layer_dir, read_layer

RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType(), False),
        T.StructField("finished_at", T.StringType(), False),
        T.StructField("error", T.StringType(), True),
    ]
)
SUCCEEDED = "succeeded"
FAILED = "failed"


def daily_load(
    spark: SparkSession,
    feeds,
    rates,
    root: str,
    day: str,
    lenient: bool = False,
    retries: int = 3,
    retry_delay_s: float = 0.0,
    ingested_at: str | None = None,
) -> DataFrame:
    """Stage ``day`` from ``feeds`` into ``root``, then curate it; retried up to ``retries`` times.

    Returns the day's gold as written.
    """
    day = processing_date(day)
    rates = rate_lookup(rates)
    attempt = 0
    while True:
        try:
            ingest_to_staging(feeds.for_day(day), root, day, ingested_at=ingested_at, lenient=lenient)
            return curate_day(spark, root, day, rates)
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(retry_delay_s)


def _record(spark: SparkSession, root: str, day: str, status: str, error: str | None) -> None:
    row = spark.createDataFrame([(status, utc_now_iso(), error)], RUN_RECORD_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(f"{layer_dir(root, RUNS_DIR)}/proc_date={day}")


def run_records(spark: SparkSession, root: str) -> DataFrame:
    """Outcome recorded for each finished day: ``proc_date, status, finished_at, error``."""
    schema = T.StructType(RUN_RECORD_SCHEMA.fields + [T.StructField("proc_date", T.StringType(), True)])
    try:
        return spark.read.schema(schema).json(layer_dir(root, RUNS_DIR))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def backfill_daily_loads(
    spark: SparkSession,
    feeds,
    rates,
    root: str,
    days: list[str] | None = None,
    lenient: bool = False,
    retries: int = 3,
    on_day_start: Callable[[str], None] | None = None,
    days_at_once: int = 4,
) -> DataFrame:
    """Run :func:`daily_load` for each day, resuming after a stop.

    ``days`` defaults to every landing day of ``feeds``. Days start in ascending order, up to
    ``days_at_once`` side by side: each writes partitions of its own. A day recorded as
    succeeded is skipped; any other day is run from the start, its outcome is recorded after
    it ends, and a failure does not stop the other days. ``on_day_start`` is called with each
    day about to run; if it raises, no further day starts. Returns the gold of all
    successful days, with ``proc_date``.
    """
    todo = sorted(days if days is not None else feeds.days())
    rates = rate_lookup(rates)
    succeeded = run_records(spark, root).filter(F.col("status") == SUCCEEDED).select("proc_date")
    finished = {r.proc_date for r in succeeded.collect()}

    def run(day: str) -> None:
        try:
            daily_load(spark, feeds, rates, root, day, lenient=lenient, retries=retries)
        except Exception as exc:
            _record(spark, root, day, FAILED, str(exc) or type(exc).__name__)
        else:
            _record(spark, root, day, SUCCEEDED, None)

    free = BoundedSemaphore(days_at_once)
    with ThreadPoolExecutor(max_workers=days_at_once) as pool:
        jobs = []
        for day in todo:
            if day in finished:
                continue
            free.acquire()
            if on_day_start is not None:
                on_day_start(day)
            jobs.append(pool.submit(run, day))
            jobs[-1].add_done_callback(lambda _: free.release())
    for job in jobs:
        job.result()
    succeeded = run_records(spark, root).filter(F.col("status") == SUCCEEDED).select("proc_date")
    gold = read_layer(spark, root, GOLD_DIR)
    return gold.join(succeeded, "proc_date", "left_semi").select(*gold.columns)
