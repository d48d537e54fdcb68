"""Behaviour of the jobs: staging against a Python statement of the feeds, layer
replacement and reruns, failures in the right places, backfill and its resumption."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.curation import curate_day
from ledgerline.plans.daily import backfill_daily_loads, daily_load, run_records
from ledgerline.plans.ingest import ingest_to_staging
from ledgerline.plans.tables import FeedTables
from ledgerline.schemas import ERRORS_DIR, GOLD_DIR, STAGING_DIR
from ledgerline.session import new_run_dir
from ledgerline.sources.layers import partition_dir, read_layer, read_partition
from tests.compare import assert_same_rows, rows_of_spark
from tests.pyref import stage_lines

DAY = "2026-06-10"
BROKEN = "2026-06-07"


def _feeds_of_day(folder: str, day: str):
    s = pd.read_parquet(f"{folder}/santiago_csv.parquet")
    b = pd.read_parquet(f"{folder}/buenos_aires_jsonl.parquet")
    lima = pq.read_table(f"{folder}/lima_parquet.parquet").to_pylist()
    s = s[(s.proc_date == day) & (s.line_no > 1)].line.tolist()
    b = b[b.proc_date == day].line.tolist()
    rows = [(r["transaction_id"], r["city"], r["local_value"], r["sales_date"]) for r in lima if r["proc_date"] == day]
    return s, b, rows


def test_ingest_matches_python_statement(spark, sf001):
    staged = jobs.ingest_to_staging(spark, sf001, DAY)
    rows = staged.collect()
    assert len({r.ingestado_at for r in rows}) == 1
    assert rows[0].ingestado_at.endswith("+00:00") and "T" in rows[0].ingestado_at
    assert {r.proc_date for r in rows} == {DAY}
    actual = [(r.id_transaccion, r.ciudad, r.monto_original, r.moneda_origen, r.fecha_transaccion) for r in rows]
    assert_same_rows(actual, stage_lines(*_feeds_of_day(sf001, DAY)), label="ingest")


def test_strict_ingest_fails_on_broken_day(spark, sf001):
    with pytest.raises(Exception, match="broken"):
        jobs.ingest_to_staging(spark, sf001, BROKEN).collect()
    with pytest.raises(Exception, match="broken"):
        jobs.scan_santiago_csv(spark, sf001, BROKEN).count()
    with pytest.raises(Exception, match="broken"):
        jobs.scan_buenos_aires_jsonl(spark, sf001, BROKEN).count()


def test_lenient_day_equals_strict_day_without_broken_lines(spark, sf001):
    strict = rows_of_spark(jobs.daily_load(spark, sf001, DAY))
    lenient = rows_of_spark(jobs.daily_load_lenient(spark, sf001, DAY))
    assert_same_rows(lenient, strict, label="lenient vs strict")


def test_daily_load_rerun_replaces_only_its_day(spark, sf001):
    feeds = FeedTables.from_folder(spark, sf001)
    rates = spark.read.parquet(f"{sf001}/tipo_cambio.parquet")
    root = new_run_dir(spark, "test-rerun")
    first = rows_of_spark(daily_load(spark, feeds, rates, root, DAY))
    other = rows_of_spark(daily_load(spark, feeds, rates, root, "2026-06-11"))
    again = rows_of_spark(daily_load(spark, feeds, rates, root, DAY))
    assert_same_rows(again, first, label="rerun")
    assert_same_rows(rows_of_spark(read_partition(spark, root, GOLD_DIR, "2026-06-11")), other, label="other day")
    # A rerun whose inputs lost every rejected line leaves an empty dead-letter day.
    clean = FeedTables(
        feeds.santiago.filter(F.lit(False)),
        feeds.buenos_aires.filter(F.lit(False)),
        feeds.lima.filter((F.col("city") == "Lima") & (F.col("local_value") > 0) & F.col("transaction_id").isNotNull()),
    )
    daily_load(spark, clean, rates, root, DAY)
    assert read_partition(spark, root, ERRORS_DIR, DAY).count() == 0
    assert read_partition(spark, root, GOLD_DIR, DAY).count() > 0
    assert read_partition(spark, root, GOLD_DIR, "2026-06-11").count() == len(other)


def test_curating_a_day_never_staged_fails(spark, sf001):
    rates = spark.read.parquet(f"{sf001}/tipo_cambio.parquet")
    root = new_run_dir(spark, "test-missing-day")
    with pytest.raises(Exception):
        curate_day(spark, root, "2026-06-12", rates)


def test_missing_rate_fails_only_for_surviving_rows(spark):
    root = new_run_dir(spark, "test-rates")
    # Made-up staged rows for the test: one valid BRL sale and one rejected XXX sale.
    rows = [
        ("BR-1", "Lima", "10", "BRL", "2026-06-01", "2026-06-02T00:00:00.000000+00:00"),
        ("XX-1", "Quito", "10", "XXX", "2026-06-01", "2026-06-02T00:00:00.000000+00:00"),
    ]
    staged = spark.createDataFrame(rows, "id_transaccion string, ciudad string, monto_original string, moneda_origen string, fecha_transaccion string, ingestado_at string")
    staged.write.mode("overwrite").parquet(partition_dir(root, STAGING_DIR, "2026-06-01"))
    rates = spark.createDataFrame([("CLP", "Chile", 0.001)], "codigo_moneda string, pais string, factor_usd double")
    with pytest.raises(Exception, match="no rate"):
        curate_day(spark, root, "2026-06-01", rates)
    rates_brl = spark.createDataFrame([("BRL", "Brasil", 0.2)], "codigo_moneda string, pais string, factor_usd double")
    gold = curate_day(spark, root, "2026-06-01", rates_brl).collect()
    assert [(r.id_transaccion, r.monto_usd) for r in gold] == [("BR-1", 2.0)]
    letters = read_partition(spark, root, ERRORS_DIR, "2026-06-01").collect()
    assert [r.raw_record.moneda_origen for r in letters] == ["XXX"]


def test_dead_letters_are_utf8_json_lines_with_nulls(spark, sf001):
    df = jobs.dead_letter_queue(spark, sf001)
    assert df.count() > 0
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(
        os.path.join(df.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0], "part-*")))
    assert "\\u00" not in text
    assert '"ciudad":null' in text or "null" in text


def test_backfill_and_resume_give_the_same_gold(spark, sf001):
    full = rows_of_spark(jobs.backfill_daily_loads(spark, sf001))
    days = {r[4] for r in full}
    assert BROKEN not in days and len(days) == 13
    resumed = rows_of_spark(jobs.resume_backfill_after_stop(spark, sf001))
    assert_same_rows(resumed, full, label="resumed backfill")


def test_backfill_records_outcomes(spark, sf001):
    feeds = FeedTables.from_folder(spark, sf001)
    rates = spark.read.parquet(f"{sf001}/tipo_cambio.parquet")
    root = new_run_dir(spark, "test-records")
    backfill_daily_loads(spark, feeds, rates, root, days=["2026-06-06", BROKEN, "2026-06-08"])
    records = {r.proc_date: r.status for r in run_records(spark, root).collect()}
    assert records == {"2026-06-06": "succeeded", BROKEN: "failed", "2026-06-08": "succeeded"}
    gold_days = {r.proc_date for r in read_layer(spark, root, GOLD_DIR).select("proc_date").distinct().collect()}
    assert gold_days == {"2026-06-06", "2026-06-08"}


def test_replace_day_partition_keeps_other_days(spark, sf001):
    layer = jobs.replace_day_partition(spark, sf001, "2026-06-03")
    hist = spark.read.parquet(f"{sf001}/psa_history.parquet")
    others = hist.filter(F.col("proc_date") != "2026-06-03").select(*layer.columns)
    assert_same_rows(rows_of_spark(layer.filter(F.col("proc_date") != "2026-06-03")), rows_of_spark(others), label="others")
    new_day = layer.filter(F.col("proc_date") == "2026-06-03")
    expected = stage_lines(*_feeds_of_day(sf001, "2026-06-03"))
    assert_same_rows([tuple(r)[:5] for r in new_day.collect()], expected, label="restaged day")


def test_ingest_writes_only_its_partition(spark, sf001):
    feeds = FeedTables.from_folder(spark, sf001)
    root = new_run_dir(spark, "test-ingest")
    ingest_to_staging(feeds.for_day(DAY), root, DAY)
    assert os.listdir(os.path.join(root, STAGING_DIR)) == [f"proc_date={DAY}"]


def test_recuration_of_all_days_writes_nothing_when_it_fails(spark, sf001):
    from ledgerline.jobs import import_staging_history
    from ledgerline.plans.curation import curate_all_days

    root = new_run_dir(spark, "test-all-days")
    hist = spark.read.parquet(f"{sf001}/psa_history.parquet")
    rates = spark.read.parquet(f"{sf001}/tipo_cambio.parquet")
    import_staging_history(hist, root)
    before = rows_of_spark(curate_all_days(spark, root, rates))
    # A made-up valid sale in a currency the rate table lacks, staged on an extra day.
    extra = spark.createDataFrame(
        [("XX-1", "Lima", "10", "XXX", "2026-06-05", "2026-06-06T00:00:00.000000+00:00", "2026-06-05")],
        "id_transaccion string, ciudad string, monto_original string, moneda_origen string, "
        "fecha_transaccion string, ingestado_at string, proc_date string",
    )
    import_staging_history(extra, root)
    with pytest.raises(Exception, match="no rate"):
        curate_all_days(spark, root, rates)
    assert_same_rows(rows_of_spark(read_layer(spark, root, GOLD_DIR)), before, label="gold untouched")


def test_reading_a_day_never_staged_fails(spark, sf001):
    with pytest.raises(Exception):
        jobs.scan_staging_day(spark, sf001, "2026-06-12").collect()
    assert jobs.scan_staging_day(spark, sf001, "2026-06-03").count() > 0


def test_command_line_over_line_tables(spark, sf001):
    from ledgerline.__main__ import main

    root = new_run_dir(spark, "test-cli-tables")
    main(["ingest", "--root", root, "--tables", sf001, "--proc_date", DAY])
    assert read_partition(spark, root, STAGING_DIR, DAY).count() == len(stage_lines(*_feeds_of_day(sf001, DAY)))
