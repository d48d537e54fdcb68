"""Streaming staging and curation: files arriving in several batches, a restart from the
checkpoint, and a better survivor arriving after another was shown."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from ledgerline.schemas import STAGING_DIR
from ledgerline.session import new_run_dir
from ledgerline.sources.layers import read_layer
from ledgerline.streaming.curation import (
    compact_gold,
    compact_rejection_counts,
    current_gold,
    current_rejection_counts,
    read_staged_stream,
    start_curation_stream,
    start_rejection_count_stream,
)
from ledgerline.streaming.staging import read_feed_streams, start_staging_stream
from tests.compare import assert_same_rows, rows_of_spark


def _split(table: pa.Table, column: str, folder: str) -> list[tuple[str, pa.Table]]:
    """Split a table into one Parquet file per value of ``column`` (files to feed a stream)."""
    os.makedirs(folder, exist_ok=True)
    parts = []
    for value in sorted(set(table.column(column).to_pylist())):
        part = table.filter(pa.compute.equal(table.column(column), value))
        parts.append((f"{folder}/part-{value}.parquet", part))
    return parts


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_staging_stream_restart_neither_loses_nor_repeats(spark, sf001):
    root = new_run_dir(spark, "test-stream-staging")
    inputs = {}
    for name in ("santiago_csv", "buenos_aires_jsonl", "lima_parquet"):
        inputs[name] = _split(pq.read_table(f"{sf001}/{name}.parquet"), "proc_date", f"{root}/in/{name}")
    ck = f"{root}/_checkpoints"
    # First arrival: the first half of the days; then the rest lands and the job restarts.
    for stage in (slice(0, 7), slice(7, None)):
        for name, parts in inputs.items():
            for path, part in parts[stage]:
                pq.write_table(part, path)
        streams = read_feed_streams(spark, *(f"{root}/in/{n}" for n in inputs), max_files_per_trigger=2)
        _run(start_staging_stream(*streams, root=root, checkpoint_root=ck))
    staged = read_layer(spark, root, STAGING_DIR).drop("ingestado_at")
    expected = jobs.stream_ingest_to_staging(spark, sf001).drop("ingestado_at")
    assert_same_rows(rows_of_spark(staged), rows_of_spark(expected), label="restarted stream")
    per_day = {r.proc_date: r["count"] for r in staged.groupBy("proc_date").count().collect()}
    assert "2026-06-07" in per_day and len(per_day) == 14


def test_curation_stream_pins_survivor_and_survives_restart(spark, sf001):
    root = new_run_dir(spark, "test-stream-gold")
    hist = pq.read_table(f"{sf001}/psa_history.parquet")
    # Later days arrive first, and each day arrives in two files taken in reverse row
    # order, so a day's survivor can be shown before a better row of it arrives.
    parts = _split(hist, "proc_date", f"{root}/staged-all")
    folder = f"{root}/in"
    os.makedirs(folder)
    rates = spark.read.parquet(f"{sf001}/tipo_cambio.parquet")
    ck = f"{root}/_checkpoints"
    half = len(parts) // 2
    for i, batch in enumerate((parts[half:], parts[:half])):
        for path, part in batch:
            n = part.num_rows
            pq.write_table(part.slice(n // 2), f"{folder}/{os.path.basename(path)}-b.parquet")
            pq.write_table(part.slice(0, n // 2), f"{folder}/{os.path.basename(path)}-a.parquet")
        staged = read_staged_stream(spark, folder, max_files_per_trigger=3)
        _run(start_curation_stream(staged, rates, root, ck))
        _run([start_rejection_count_stream(read_staged_stream(spark, folder, max_files_per_trigger=3), root, ck)])
        if i == 0:
            assert compact_gold(spark, root) is not None and compact_rejection_counts(spark, root) is not None
    assert_same_rows(rows_of_spark(current_gold(spark, root)), rows_of_spark(jobs.curate_all_days(spark, sf001)), label="gold")
    assert_same_rows(
        rows_of_spark(current_rejection_counts(spark, root)), rows_of_spark(jobs.rejection_reason_counts(spark, sf001)), label="counts"
    )


@pytest.mark.parametrize("name", ["stream_curate_to_gold", "stream_rejection_counts"])
def test_stream_jobs_equal_batch_jobs(spark, sf001, name):
    batch = {"stream_curate_to_gold": jobs.curate_all_days, "stream_rejection_counts": jobs.rejection_reason_counts}[name]
    assert_same_rows(rows_of_spark(getattr(jobs, name)(spark, sf001)), rows_of_spark(batch(spark, sf001)), label=name)


def test_current_tables_are_empty_before_any_batch(spark):
    root = new_run_dir(spark, "test-stream-empty")
    assert current_gold(spark, root).count() == 0
    assert current_rejection_counts(spark, root).count() == 0


def test_landing_stream_picks_up_new_days_once(spark):
    import pyarrow as pa

    from ledgerline.streaming.staging import start_landing_stream

    root = new_run_dir(spark, "test-landing-stream")
    landing = f"{root}/landing"

    def land(day: str, santiago: str, buenos_aires: str) -> None:
        # Made-up feed files for the test.
        os.makedirs(f"{landing}/proc_date={day}")
        with open(f"{landing}/proc_date={day}/ventas_santiago-000.csv", "w", encoding="utf-8") as f:
            f.write("id_transaccion,ciudad,monto,fecha\n" + santiago)
        with open(f"{landing}/proc_date={day}/ventas_buenos_aires-000.json", "w", encoding="utf-8") as f:
            f.write(buenos_aires)
        pq.write_table(pa.table({"transaction_id": ["L-" + day], "city": ["Lima"], "local_value": [1e7], "sales_date": [day]}),
                       f"{landing}/proc_date={day}/ventas_lima-000.parquet")

    ck = f"{root}/_checkpoints"
    land("2026-06-10", "S-1,Santiago,10,2026-06-10\n", '{"tx_id": "B-1", "sucursal": "Buenos Aires", "total": 5, "timestamp": "t"}\n')
    _run(start_landing_stream(spark, landing, root, ck))
    land("2026-06-11", "S-2,Santiago,20\n\nS-3,Lima,30,2026-06-11\n", '{"tx_id": "B-2", "total": true, "sucursal": null, "timestamp": "t"}\n')
    _run(start_landing_stream(spark, landing, root, ck))
    staged = sorted((r.proc_date, r.id_transaccion, r.monto_original, r.moneda_origen) for r in read_layer(spark, root, STAGING_DIR).collect())
    assert staged == [
        ("2026-06-10", "B-1", "5", "ARS"), ("2026-06-10", "L-2026-06-10", "10000000.0", "PEN"), ("2026-06-10", "S-1", "10", "CLP"),
        ("2026-06-11", "B-2", "True", "ARS"), ("2026-06-11", "L-2026-06-11", "10000000.0", "PEN"), ("2026-06-11", "S-3", "30", "CLP"),
    ]
    quarantined = sorted((r.proc_date, r.feed, r.line, r.problem) for r in read_layer(spark, root, "quarantine").collect())
    assert quarantined == [
        ("2026-06-11", "santiago", "", "too_few_fields"), ("2026-06-11", "santiago", "S-2,Santiago,20", "too_few_fields"),
    ]
