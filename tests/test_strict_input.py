"""Odd spellings of feed lines, amounts and times, and what a failed run leaves behind.

All lines, sales and rates here are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.amounts import amount_is_numeric, round_half_even_3
from ledgerline.operators.curate import checked_rates
from ledgerline.plans.curation import curate_day
from ledgerline.plans.daily import backfill_daily_loads, run_records
from ledgerline.plans.tables import FeedTables
from ledgerline.schemas import ERRORS_DIR, GOLD_DIR, STAGING_COLUMNS, STAGING_DIR
from ledgerline.sources.feeds import parse_buenos_aires_lines, parse_santiago_lines, read_santiago_files
from ledgerline.sources.layers import read_partition, replace_partition

DAY = "2026-06-10"
REST = '"tx_id":"BA-1","sucursal":"lima","timestamp":"2026-06-10"'


def _lines(spark, texts):
    return spark.createDataFrame([(DAY, "f", i + 2, t) for i, t in enumerate(texts)], "proc_date string, file_name string, line_no long, line string")


def test_json_amount_is_the_top_level_one(spark):
    digits = "12345678901234567890123456789012345678901"
    cases = {
        f'{{"meta":{{"total":7}},"total":200.5,{REST}}}': ("200.5", None),
        f'{{"total":{digits},{REST}}}': (digits, None),
        f'{{"total":1,"total":2,{REST}}}': ("2", None),
        f'{{"total":61685.00,{REST}}}': ("61685.0", None),
        f'{{"total":1,{REST}}}{{"total":2,{REST}}}': (None, "not_json_object"),
        f'{{"total":1,{REST}}} junk }}': (None, "not_json_object"),
        f'{{"total":1,{REST}}},{{"total":2}}': (None, "not_json_object"),
        f"{{{REST}}}": (None, "missing_key"),
    }
    rows = parse_buenos_aires_lines(_lines(spark, cases)).select("line", "total", "problem").collect()
    assert len(rows) == len(cases)
    for r in rows:
        total, problem = cases[r.line]
        assert r.problem == problem
        assert problem or r.total == total


def test_blank_csv_lines_are_short(spark, tmp_path):
    texts = ["a,lima,1,2026", "", "   ", "a,b"]
    problems = [r.problem for r in parse_santiago_lines(_lines(spark, texts)).orderBy("line_no").collect()]
    assert problems == [None] + ["too_few_fields"] * 3
    (tmp_path / "ventas_santiago.csv").write_text("id_transaccion,ciudad,monto,fecha\na,lima,1,2026\n\n   \n")
    problems = [r.problem for r in read_santiago_files(spark, str(tmp_path / "*.csv")).collect()]
    assert sorted(problems, key=str) == [None] + ["too_few_fields"] * 2


@pytest.mark.parametrize("end", ["\u0085", " ", " "])
def test_amounts_end_where_the_text_ends(spark, end):
    assert spark.createDataFrame([("12" + end,)], "a string").select(amount_is_numeric("a")).first()[0] is False


def test_rounding_of_large_amounts(spark):
    rng = random.Random(1)
    values = [4000000000000.0005, 2.0**43 - 0.001] + [rng.uniform(1e9, 1e13) for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even_3("v").alias("r")).collect()
    assert all(r.r == round(r.v, 3) for r in rows)


def test_conflicting_rates_fail_every_read(spark):
    rates = spark.createDataFrame([("CLP", "x", 1.0), ("CLP", "x", 2.0)], "codigo_moneda string, pais string, factor_usd double")
    with pytest.raises(Exception, match="conflicting rates"):
        checked_rates(rates).count()


def _staged(spark, *rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STAGING_COLUMNS))


def _sale(id_, city="Lima", amount="5", currency="PEN"):
    values = {"id_transaccion": id_, "ciudad": city, "monto_original": amount, "moneda_origen": currency, "fecha_transaccion": DAY, "ingestado_at": "t"}
    return tuple(values[c] for c in STAGING_COLUMNS)


def test_failed_rerun_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    replace_partition(_staged(spark, _sale("a"), _sale("b", city="?")), root, STAGING_DIR, DAY)
    curate_day(spark, root, DAY, spark.createDataFrame([("PEN", 2.0)], "codigo_moneda string, factor_usd double"))
    with pytest.raises(Exception, match="no rate"):
        curate_day(spark, root, DAY, spark.createDataFrame([("CLP", 2.0)], "codigo_moneda string, factor_usd double"))
    assert read_partition(spark, root, GOLD_DIR, DAY).count() == 1
    assert read_partition(spark, root, ERRORS_DIR, DAY).count() == 1
    broken = _staged(spark, _sale("a")).where(F.raise_error(F.lit("broken line")).cast("boolean"))
    with pytest.raises(Exception, match="broken line"):
        replace_partition(broken, root, STAGING_DIR, DAY)
    assert read_partition(spark, root, STAGING_DIR, DAY).count() == 2
    replace_partition(_staged(spark, _sale("a")).where("false"), root, STAGING_DIR, DAY)
    assert read_partition(spark, root, STAGING_DIR, DAY).count() == 0


def test_restarted_backfill_redoes_failed_days(spark, tmp_path):
    text = "proc_date string, file_name string, line_no long, line string"
    feeds = FeedTables(
        spark.createDataFrame([(DAY, "f", 2, "a,Santiago,5,2026-06-10")], text),
        spark.createDataFrame([], text),
        spark.createDataFrame([], "proc_date string, file_name string, transaction_id string, city string, local_value double, sales_date string"),
    )
    rates = lambda code: spark.createDataFrame([(code, 2.0)], "codigo_moneda string, factor_usd double")
    assert feeds.days() == [DAY]
    assert backfill_daily_loads(spark, feeds, rates("PEN"), str(tmp_path), retries=0).count() == 0
    record = run_records(spark, str(tmp_path)).first()
    assert record.status == "failed" and "no rate" in record.error
    assert backfill_daily_loads(spark, feeds, rates("CLP"), str(tmp_path)).count() == 1
