"""The seven-sale scenario through real landing files: CSV, JSON Lines and Parquet, read
with Spark's file readers, staged, curated, and checked sale by sale."""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline.plans.daily import daily_load
from ledgerline.plans.tables import LandingFiles
from ledgerline.schemas import ERRORS_DIR, STAGING_DIR
from ledgerline.session import new_run_dir
from ledgerline.sources.layers import read_partition
from ledgerline.sources.rates import read_rates_csv

DAY = "2026-06-10"


def _land(root: str, day: str, santiago: str, buenos_aires: str, lima: dict) -> str:
    landing = f"{root}/landing/proc_date={day}"
    os.makedirs(landing)
    with open(f"{landing}/ventas_santiago-000.csv", "w", encoding="utf-8") as f:
        f.write(santiago)
    with open(f"{landing}/ventas_buenos_aires-000.json", "w", encoding="utf-8") as f:
        f.write(buenos_aires)
    pq.write_table(pa.table(lima), f"{landing}/ventas_lima-000.parquet")
    return f"{root}/landing"


@pytest.fixture()
def scenario(spark):
    root = new_run_dir(spark, "test-scenario")
    # The standard sample sales of the three branches and their rates: a case with known answers.
    santiago = "id_transaccion,ciudad,monto,fecha\nSTGO-001,Santiago,25000,2026-06-10\nSTGO-002,Santiago,42000,2026-06-10\n"
    buenos_aires = (
        '{"tx_id": "BA-551", "sucursal": "Buenos Aires", "total": 12000, "timestamp": "2026-06-10"}\n'
        '{"tx_id": "BA-552", "sucursal": "BsAs_Erronea", "total": -500, "timestamp": "2026-06-10"}\n'
        '{"tx_id": "BA-553", "sucursal": "Buenos Aires", "total": "NULO_ERROR", "timestamp": "2026-06-10"}\n'
    )
    lima = {
        "transaction_id": ["LIMA-981", "LIMA-982"],
        "city": ["Lima", "Lima"],
        "local_value": [150.5, 89.9],
        "sales_date": ["2026-06-10", "2026-06-10"],
    }
    landing = _land(root, DAY, santiago, buenos_aires, lima)
    with open(f"{root}/tipo_cambio.csv", "w", encoding="utf-8") as f:
        f.write("codigo_moneda,pais,factor_usd\nCLP,Chile,0.0011\nPEN,Peru,0.27\nARS,Argentina,0.001\n")
    return root, landing


def test_seven_sales(spark, scenario):
    root, landing = scenario
    rates = read_rates_csv(spark, f"{root}/tipo_cambio.csv")
    gold = {r.id_transaccion: r.monto_usd for r in daily_load(spark, LandingFiles(spark, landing), rates, f"{root}/out", DAY).collect()}
    assert gold == {"STGO-001": 27.5, "STGO-002": 46.2, "LIMA-981": 40.635, "LIMA-982": 24.273, "BA-551": 12.0}
    letters = {r.raw_record.id_transaccion: r.motivo_rechazo for r in read_partition(spark, f"{root}/out", ERRORS_DIR, DAY).collect()}
    assert letters == {
        "BA-552": "monto menor a cero o Ciudad no autorizada en contrato regional",
        "BA-553": "Monto no corresponde a un formato numerico valido (float/int)",
    }
    staged = read_partition(spark, f"{root}/out", STAGING_DIR, DAY).collect()
    assert sorted(r.moneda_origen for r in staged) == ["ARS"] * 3 + ["CLP"] * 2 + ["PEN"] * 2
    assert {r.monto_original for r in staged if r.moneda_origen == "PEN"} == {"150.5", "89.9"}


def test_short_csv_line_in_files_fails_the_day(spark):
    root = new_run_dir(spark, "test-short-file")
    landing = _land(
        root, DAY,
        "id_transaccion,ciudad,monto,fecha\nSTGO-1,Santiago,100\n",
        '{"tx_id": "BA-1", "sucursal": "Buenos Aires", "total": 1, "timestamp": "2026-06-10"}\n',
        {"transaction_id": ["L-1"], "city": ["Lima"], "local_value": [1.0], "sales_date": ["2026-06-10"]},
    )
    feeds = LandingFiles(spark, landing).for_day(DAY)
    assert [r.problem for r in feeds.santiago.collect()] == ["too_few_fields"]
    rates = spark.createDataFrame([("CLP", "Chile", 0.001)], "codigo_moneda string, pais string, factor_usd double")
    with pytest.raises(Exception, match="broken santiago line"):
        daily_load(spark, LandingFiles(spark, landing), rates, f"{root}/out", DAY, retries=0)


def test_command_line_daily_run(spark, scenario):
    from ledgerline.__main__ import main

    root, landing = scenario
    out = f"{root}/cli"
    main(["daily", "--root", out, "--landing", landing, "--rates", f"{root}/tipo_cambio.csv", "--proc_date", DAY])
    gold = read_partition(spark, out, "gold", DAY).collect()
    assert sorted(r.id_transaccion for r in gold) == ["BA-551", "LIMA-981", "LIMA-982", "STGO-001", "STGO-002"]
    with pytest.raises(ValueError):
        main(["curate", "--root", out, "--rates", f"{root}/tipo_cambio.csv", "--proc_date", "10/06/2026"])


def test_backfill_over_landing_files(spark, scenario):
    root, landing = scenario
    rates = read_rates_csv(spark, f"{root}/tipo_cambio.csv")
    feeds = LandingFiles(spark, landing)
    assert feeds.days() == [DAY]
    from ledgerline.plans.daily import backfill_daily_loads

    gold = backfill_daily_loads(spark, feeds, rates, f"{root}/bf")
    assert gold.count() == 5 and gold.columns[-1] == "proc_date"


def test_inferred_reads_of_landing_files(spark, scenario):
    from ledgerline.sources.feeds import read_inferred

    _, landing = scenario
    base = f"{landing}/proc_date={DAY}"
    csv_types = dict(read_inferred(spark, f"{base}/ventas_santiago-000.csv", "csv").dtypes)
    assert csv_types == {"id_transaccion": "string", "ciudad": "string", "monto": "int", "fecha": "date"}
    json_types = dict(read_inferred(spark, f"{base}/ventas_buenos_aires-000.json", "json").dtypes)
    assert json_types["total"] == "string" and json_types["tx_id"] == "string"
    parquet_types = dict(read_inferred(spark, f"{base}/ventas_lima-000.parquet", "parquet").dtypes)
    assert parquet_types["local_value"] == "double"


def test_lenient_run_over_files_quarantines_broken_lines(spark):
    root = new_run_dir(spark, "test-lenient-files")
    # Made-up feed files for the test; the second JSON line is deliberately cut short.
    landing = _land(
        root, DAY,
        'id_transaccion,ciudad,monto,fecha\nSTGO-1,"Santiago, Centro",100,2026-06-10\nSTGO-2,Santiago,200,2026-06-10\n'
        "STGO-3,Santiago,300\n",
        '{"tx_id": "BA-1", "sucursal": "Buenos Aires", "total": 1000, "timestamp": "2026-06-10"}\n'
        '{"tx_id": "BA-2", "sucursal": "Buen\n',
        {"transaction_id": [None], "city": ["Lima"], "local_value": [float("nan")], "sales_date": [None]},
    )
    rates = spark.createDataFrame(
        [("CLP", "Chile", 0.001), ("ARS", "Argentina", 0.001), ("PEN", "Peru", 0.27)],
        "codigo_moneda string, pais string, factor_usd double",
    )
    gold = {r.id_transaccion: r.monto_usd for r in daily_load(spark, LandingFiles(spark, landing), rates, f"{root}/out", DAY, lenient=True).collect()}
    assert gold["STGO-2"] == 0.2 and gold["BA-1"] == 1.0 and math.isnan(gold["None"])
    staged = {r.id_transaccion: r for r in read_partition(spark, f"{root}/out", STAGING_DIR, DAY).collect()}
    assert staged["STGO-1"].ciudad == "Santiago, Centro" and staged["None"].monto_original == "nan"
    assert staged["None"].fecha_transaccion == "None"
    quarantined = read_partition(spark, f"{root}/out", "quarantine", DAY).collect()
    assert sorted((q.feed, q.problem, q.line) for q in quarantined) == [
        ("buenos_aires", "not_json_object", '{"tx_id": "BA-2", "sucursal": "Buen'),
        ("santiago", "too_few_fields", "STGO-3,Santiago,300"),
    ]


def test_command_line_stream_once(spark, scenario):
    from ledgerline.__main__ import main

    root, landing = scenario
    main(["stream", "--root", f"{root}/streamed", "--landing", landing, "--every", "once"])
    assert read_partition(spark, f"{root}/streamed", STAGING_DIR, DAY).count() == 7


def test_continuous_staging_feeds_continuous_curation(spark, scenario):
    from ledgerline.sources.layers import layer_dir
    from ledgerline.streaming.curation import current_gold, read_staged_stream, start_curation_stream
    from ledgerline.streaming.staging import start_landing_stream

    root, landing = scenario
    out = f"{root}/continuous"
    for q in start_landing_stream(spark, landing, out, f"{out}/_checkpoints/staging"):
        q.awaitTermination()
    rates = read_rates_csv(spark, f"{root}/tipo_cambio.csv")
    staged = read_staged_stream(spark, layer_dir(out, STAGING_DIR))
    for q in start_curation_stream(staged, rates, out, f"{out}/_checkpoints/curation"):
        q.awaitTermination()
    gold = {r.id_transaccion: r.monto_usd for r in current_gold(spark, out).collect()}
    assert gold == {"STGO-001": 27.5, "STGO-002": 46.2, "LIMA-981": 40.635, "LIMA-982": 24.273, "BA-551": 12.0}
