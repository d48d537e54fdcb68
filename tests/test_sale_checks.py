"""Quantiles, profiles, stored summaries and checks of single sales, against plain Python versions."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline import jobs
from ledgerline.plans import day_summaries, sale_checks
from ledgerline.plans.tables import FeedTables
from ledgerline.sources.feeds import parse_buenos_aires_lines, parse_santiago_lines
from ledgerline.sources.layers import read_layer, replace_days
from ledgerline.schemas import GOLD_DIR
from ledgerline.session import new_run_dir
from tests.compare import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profile_of_all_feeds(spark, request, folder):
    tables = FeedTables.from_folder(spark, request.getfixturevalue(folder))
    santiago = parse_santiago_lines(tables.santiago).where("problem IS NULL").select("id_transaccion", "ciudad", "monto", "fecha")
    buenos_aires = parse_buenos_aires_lines(tables.buenos_aires).where("problem IS NULL").select("tx_id", "sucursal", "total", "timestamp", "line")
    feeds = {"santiago": (santiago, "monto"), "buenos_aires": (buenos_aires, "total"), "lima": (tables.lima.select("transaction_id", "city", "local_value", "sales_date"), "local_value")}
    expected = []
    for feed, (frame, amount) in feeds.items():
        rows = frame.collect()
        for column in frame.columns[:4]:
            values = [r[column] for r in rows if r[column] not in (None, "") and r[column] == r[column]]
            if column == "total":
                values = [r.total for r in rows if r.total != "" and '"total": null' not in r.line and '"total":null' not in r.line]
            if column != amount:
                top, n = min(Counter(values).items(), key=lambda kv: (-kv[1], kv[0].encode())) if values else (None, None)
                expected.append((feed, column, len(rows), len(values), len(set(values)), top, n) + (None,) * 8)
                continue
            numbers = []
            for v in values:
                try:
                    number = float(v) if str(v).isascii() else math.nan
                except ValueError:
                    continue
                if math.isfinite(number):
                    numbers.append(number)
            quartiles = [float(q) for q in np.quantile(numbers, [0.25, 0.5, 0.75])]
            spread = statistics.stdev(numbers)
            expected.append((feed, column, len(rows), len(values), None, None, None, len(numbers), statistics.fmean(numbers), spread, min(numbers), *quartiles, max(numbers)))
    assert_same_rows(rows_of_spark(jobs.profile_all_feeds(spark, request.getfixturevalue(folder))), expected, digits=4)


def test_stored_id_sketches_estimate_shared_ids(spark):
    # Day 2 resends half of day 1, day 3 shares nothing and is small.
    days = {"1": range(0, 200_000), "2": range(100_000, 300_000), "3": range(900_000, 900_010)}
    ids = [spark.range(r.start, r.stop).select(F.col("id").cast("string").alias("id_transaccion"), F.lit("PEN").alias("moneda_origen"), F.lit(d).alias("proc_date")) for d, r in days.items()]
    path = f"{new_run_dir(spark, 'test')}/ids"
    day_summaries.store_id_sketches(ids[0].union(ids[1]).union(ids[2]).union(ids[0]), path)
    got = {(r.day_a, r.day_b): r for r in day_summaries.id_overlap(spark, path).collect()}
    assert set(got) == {("1", "2"), ("1", "3"), ("2", "3")}
    assert got["1", "2"].ids_a == got["1", "3"].ids_a == pytest.approx(200_000, rel=0.02)
    assert got["1", "2"].shared_ids == pytest.approx(100_000, abs=6000)
    assert (got["1", "3"].shared_ids, got["1", "3"].ids_b) == (0, 10)


def test_quantiles_of_every_period_from_stored_sketches(spark):
    rng = random.Random(5)
    rows = [(city, rng.lognormvariate(3, 2), day) for day in "1235" for city in ("Lima", "Santiago") if (day, city) != ("3", "Lima") for _ in range(6000)]
    rows += [("Lima", math.nan, "1"), ("Buenos Aires", math.inf, "3")]
    path = f"{new_run_dir(spark, 'test')}/usd"
    day_summaries.store_usd_sketches(spark.createDataFrame([(d,) for d in "12345"], "proc_date string"), spark.createDataFrame(rows, "ciudad string, monto_usd double, proc_date string"), path)
    got = {(r.from_day, r.to_day, r.ciudad): r for r in day_summaries.usd_quantiles(spark, path).collect()}
    expected = defaultdict(list)
    for city, usd, day in rows:
        for start in "12345":
            for end in "12345":
                if start <= day <= end and usd == usd:
                    expected[start, end, city].append(usd)
    assert set(got) == set(expected)
    for key, amounts in expected.items():
        amounts, n = sorted(amounts), len(amounts)
        assert got[key].n == n and got[key].p50 <= got[key].p90
        for p, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            assert abs(amounts.index(value) + 1 - p * n) <= 0.01 * n + 1


def test_sales_sent_twice_are_found_across_cells(spark):
    rng = random.Random(11)
    stamp = lambda s: f"2026-06-0{1 + s // 86400}{'T' if s % 2 else ' '}{s // 3600 % 24:02}:{s // 60 % 60:02}:{s % 60:02}{'Z' if s % 3 else ''}"
    sales = [(f"S{i:04}", rng.choice(["Lima", "Santiago"]), rng.randrange(1000, 1060) / 1000, rng.randrange(80_000, 95_000)) for i in range(1200)]
    rows = [(i, c, u, stamp(s), "d") for i, c, u, s in sales]
    odd = [("X1", "Lima", 1.0, "2026-06-01", "d"), ("X2", "Lima", 1.0, None, "d"), ("None", "Lima", 1.0, stamp(80_000), "d"), ("X3", "Lima", math.inf, stamp(80_000), "d"), ("X4", "Lima", math.inf, stamp(80_000), "d")]
    frame = spark.createDataFrame(rows + odd, "id_transaccion string, ciudad string, monto_usd double, fecha_compras string, proc_date string")
    got = Counter((r.id_first, r.id_second, r.seconds_apart) for r in sale_checks.same_sale_other_id(frame).collect())
    expected = Counter(
        (a[0], b[0], b[3] - a[3]) for a in sales for b in sales
        if a[1] == b[1] and (0 < b[3] - a[3] <= 300 or (a[3] == b[3] and a[0] < b[0])) and abs(round(a[2] * 1000) - round(b[2] * 1000)) <= 10
    )
    assert got == expected and len(got) > 1000


def test_tracing_one_sale_gives_its_rows_of_the_whole_trace(spark, odd_dir):
    whole = jobs.trace_sale(spark, odd_dir)
    some = whole.where("outcome = 'duplicate'").first().id_transaccion
    for ident in {some, "None", "no such sale"}:
        assert_same_rows(rows_of_spark(jobs.trace_sale(spark, odd_dir, ident)), rows_of_spark(whole.where(F.col("id_transaccion") == ident)), label=ident)


def test_layers_carry_a_filter_on_the_sale_id(spark):
    root = new_run_dir(spark, "test")
    gold = spark.range(50_000).selectExpr("CAST(id * 2 AS string) AS id_transaccion", "'Lima' AS ciudad", "1D AS monto_usd", "'d' AS fecha_compras", "'2026-06-01' AS proc_date")
    replace_days(gold, root, GOLD_DIR)
    hadoop, parquet = spark._jvm.org.apache.hadoop, spark._jvm.org.apache.parquet.hadoop
    for name in spark.read.parquet(f"{root}/{GOLD_DIR}").inputFiles():
        file = parquet.util.HadoopInputFile.fromPath(hadoop.fs.Path(name), hadoop.conf.Configuration())
        reader = parquet.ParquetFileReader.open(file)
        assert reader.getFooter().getBlocks().get(0).getColumns().get(0).getBloomFilterOffset() > 0
        reader.close()
    assert read_layer(spark, root, GOLD_DIR).where("id_transaccion = '77'").count() == 0
    assert read_layer(spark, root, GOLD_DIR).where("id_transaccion = '78'").count() == 1
