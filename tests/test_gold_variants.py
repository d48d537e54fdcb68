"""Curation at daily rates, with lasting ids and of corrected days, on sales made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline import jobs
from ledgerline.plans import curation
from ledgerline.plans.gold_history import current_sales, merge_days
from ledgerline.schemas import ERRORS_DIR, GOLD_DIR, STAGING_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.layers import read_layer

STAGED = ", ".join(f"{c} string" for c in (*STAGING_COLUMNS, "proc_date"))
DAILY = "codigo_moneda string, vigente_desde string, factor_usd double"


def _sale(ident, amount, when, day="2026-06-03", city="Lima", currency="PEN", at="t"):
    return (ident, city, amount, currency, when, at, day)


def test_daily_rates_are_those_in_force(spark):
    rates = [("PEN", "2026-01-30", 2.0), ("PEN", "2026-01-30", 2.0), ("PEN", "2026-03-02", 3.0), ("PEN", "2026-06-05", 9.0), ("CLP", "2026-02-01", 5.0)]
    expected = {
        "2026-01-30": ("2026-01-30", 2.0),
        "2026-03-01T10:00:00": ("2026-01-30", 2.0),
        "2026-03-02": ("2026-03-02", 3.0),
        "2026-02-30": ("2026-03-02", 3.0),
        "soon": ("2026-03-02", 3.0),
        "2031-12-31": ("2026-06-05", 9.0),
    }
    staged = spark.createDataFrame([_sale(f"L{i}", "1", when) for i, when in enumerate(expected)], STAGED)
    gold = curation.curate_at_daily_rates(spark, new_run_dir(spark, "test"), spark.createDataFrame(rates, DAILY), staged)
    assert {r.fecha_compras: (r.fecha_tasa, r.monto_usd) for r in gold.collect()} == expected
    assert gold.count() == len(expected)


def test_a_sale_before_the_first_rate_changes_no_day(spark, sf001):
    root, rates = new_run_dir(spark, "test"), spark.createDataFrame([("PEN", "2026-01-30", 2.0)], DAILY)
    good = spark.createDataFrame([_sale("L1", "1", "2026-02-01")], STAGED)
    curation.curate_at_daily_rates(spark, root, rates, good)
    bad = spark.createDataFrame([_sale("L1", "5", "2026-02-01"), _sale("L2", "1", "2026-01-29", day="2026-06-04"), _sale("L3", "x", "", day="2026-06-04")], STAGED)
    with pytest.raises(Exception, match="no rate"):
        curation.curate_at_daily_rates(spark, root, rates, bad)
    assert [(r.id_transaccion, r.monto_usd) for r in read_layer(spark, root, GOLD_DIR).collect()] == [("L1", 2.0)]


def test_corrections_leave_staging_and_reach_the_dead_letters(spark):
    staged = spark.createDataFrame([_sale("L1", "1", "a"), _sale("L2", "x", "a"), _sale("None", "x", "a"), _sale(None, "7", "a")], STAGED)
    sent = [("L1", "2026-06-03", None, "-1", "2"), ("L1", "2026-06-03", "Lima", "5", "1"), ("L2", "2026-06-03", None, "4", "1"), ("None", "2026-06-03", None, "4", "1")]
    corrections = spark.createDataFrame(sent, "id_transaccion string, proc_date string, ciudad string, monto_original string, enviado_at string")
    root, rates = new_run_dir(spark, "test"), spark.createDataFrame([("PEN", 1.0)], "codigo_moneda string, factor_usd double")
    gold = curation.curate_with_corrections(spark, root, rates, corrections, staged)
    assert sorted((r.id_transaccion, r.monto_usd, r.corregida) for r in gold.collect()) == [("L2", 4.0, True), ("None", 7.0, False)]
    letters = read_layer(spark, root, ERRORS_DIR).collect()
    assert sorted((r.raw_record.id_transaccion, r.raw_record.monto_original) for r in letters) == [("L1", "-1"), ("None", "x")]


def test_sales_without_an_id_keep_their_own_rows(spark):
    days = {"2026-06-03": 3, "2026-06-04": 2}
    rows = [_sale(None if i % 2 else "None", "1.50" if i else "1.5", "a", day, at=str(i)) for day, n in days.items() for i in range(n)]
    rows += [rows[0], _sale(None, "nan", "a"), _sale("L1", "9", "a"), _sale("L1", "8", "a"), _sale("None", "bad", "a")]
    rates = spark.createDataFrame([("PEN", 1.0)], "codigo_moneda string, factor_usd double")
    gold = curation.curate_with_lasting_ids(spark, new_run_dir(spark, "test"), rates, spark.createDataFrame(rows, STAGED)).collect()
    made_up = {day: {r.id_venta for r in gold if r.proc_date == day and r.monto_usd == 1.5} for day in days}
    assert [len(ids) for ids in made_up.values()] == [3, 2] and made_up["2026-06-04"] < made_up["2026-06-03"]
    assert len(gold) == 7 and max(Counter((r.proc_date, r.id_venta) for r in gold).values()) == 1
    assert [(r.id_venta, r.monto_usd) for r in gold if r.id_transaccion != "None"] == [("L1", 8.0)]


def test_lasting_ids_cover_all_valid_sales(spark, odd_dir):
    gold = jobs.gold_with_lasting_ids(spark, odd_dir)
    assert gold.count() == gold.select("proc_date", "id_venta").distinct().count()
    named = gold.where("id_transaccion <> 'None'").select("id_transaccion", "monto_usd", "proc_date")
    usual = jobs.curate_all_days(spark, odd_dir).where("id_transaccion <> 'None'").select(*named.columns)
    assert named.exceptAll(usual).count() == usual.exceptAll(named).count() == 0


def test_a_day_curated_again_takes_back_what_it_said(spark):
    gold = lambda *rows: spark.createDataFrame(rows, "id_transaccion string, ciudad string, monto_usd double, fecha_compras string, proc_date string")
    root = new_run_dir(spark, "test")
    merge_days(spark, root, gold(("A", "Lima", 1.0, "d", "1"), ("B", "Lima", 1.0, "d", "1"), ("A", "Lima", 1.0, "d", "3")))
    merge_days(spark, root, gold(("A", "Lima", 900.0, "d", "2"), ("B", "Lima", 5.0, "d", "2")))
    late = merge_days(spark, root, gold(("A", "Lima", 90.0, "d", "2")))
    assert sorted((r.id_transaccion, r.monto_usd, r.valid_from, r.valid_to) for r in late.collect() if r.id_transaccion == "A") == [
        ("A", 1.0, "1", "2"), ("A", 1.0, "3", None), ("A", 90.0, "2", "3")
    ]
    assert sorted((r.id_transaccion, r.monto_usd, r.proc_date) for r in current_sales(late).collect()) == [("A", 1.0, "3"), ("B", 1.0, "1")]
    emptied = merge_days(spark, root, gold(), days=["2", "3"])
    assert sorted(map(tuple, current_sales(emptied).select("id_transaccion", "proc_date").collect())) == [("A", "1"), ("B", "1")]


def test_stricter_rule_keeps_non_finite_amounts_out_of_gold(spark):
    staged = spark.createDataFrame([_sale("L1", "NaN", "a"), _sale("L2", "inf", "a"), _sale("L3", "1", "a"), _sale("L4", "1e999", "a")], STAGED)
    root, rates = new_run_dir(spark, "test"), spark.createDataFrame([("PEN", 1.0)], "codigo_moneda string, factor_usd double")
    jobs.import_staging_history(staged, root)
    gold = curation.curate_day(spark, root, "2026-06-03", rates, reject_non_finite=True)
    assert [r.id_transaccion for r in gold.collect()] == ["L3"]
    letters = {r.raw_record.id_transaccion: r.motivo_rechazo for r in read_layer(spark, root, ERRORS_DIR).collect()}
    assert set(letters) == {"L1", "L2", "L4"} and set(letters.values()) == {"Monto no finito (NaN o infinito)"}
