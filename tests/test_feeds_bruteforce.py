"""Feed parsing checked line by line against Python's csv and json modules, over the
whole Santiago and Buenos Aires line tables (regular and odd) and the Lima rows."""

from __future__ import annotations

import csv
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.amounts import python_float_text
from ledgerline.schemas import PROBLEM_MISSING_KEY, PROBLEM_NOT_JSON_OBJECT, PROBLEM_TOO_FEW_FIELDS
from ledgerline.sources.feeds import parse_buenos_aires_lines, parse_santiago_lines
from tests.compare import assert_same_rows


def _expected_csv(line: str):
    fields = next(csv.reader([line]))
    if len(fields) < 4:
        return (None, None, None, None, PROBLEM_TOO_FEW_FIELDS)
    return (*fields[:4], None)


def _expected_json(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return (None, None, None, None, PROBLEM_NOT_JSON_OBJECT)
    if not isinstance(obj, dict):
        return (None, None, None, None, PROBLEM_NOT_JSON_OBJECT)
    if any(k not in obj for k in ("tx_id", "sucursal", "total", "timestamp")):
        return (None, None, None, None, PROBLEM_MISSING_KEY)
    return (obj["tx_id"], obj["sucursal"], str(obj["total"]), obj["timestamp"], None)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_santiago_lines_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    path = f"{folder}/santiago_csv.parquet"
    pdf = pd.read_parquet(path)
    pdf = pdf[pdf.line_no > 1]
    expected = [(r.file_name, r.line_no, *_expected_csv(r.line)) for r in pdf.itertuples()]
    parsed = parse_santiago_lines(spark.read.parquet(path))
    actual = [
        (r.file_name, r.line_no, *((r.id_transaccion, r.ciudad, r.monto, r.fecha) if r.problem is None else (None,) * 4), r.problem)
        for r in parsed.collect()
    ]
    assert_same_rows(actual, expected, label="santiago")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_buenos_aires_lines_match_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    path = f"{folder}/buenos_aires_jsonl.parquet"
    pdf = pd.read_parquet(path)
    expected = [(r.file_name, r.line_no, *_expected_json(r.line)) for r in pdf.itertuples()]
    parsed = parse_buenos_aires_lines(spark.read.parquet(path))
    actual = [
        (r.file_name, r.line_no, *((r.tx_id, r.sucursal, r.total, r.timestamp) if r.problem is None else (None,) * 4), r.problem)
        for r in parsed.collect()
    ]
    assert_same_rows(actual, expected, label="buenos_aires")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lima_doubles_spelt_like_python(spark, request, which):
    folder = request.getfixturevalue(which)
    df = spark.read.parquet(f"{folder}/lima_parquet.parquet").select("local_value").filter(F.col("local_value").isNotNull())
    rows = df.select("local_value", python_float_text("local_value").alias("t")).collect()
    bad = [(r.local_value, r.t) for r in rows if r.t != str(r.local_value)]
    assert not bad, bad[:5]


def test_python_float_text_edges(spark):
    values = [1e7, 1e-4, 1.5e-4, 1e-5, 1e16, 1.5e16, 123456789.123, 1e22, 1.234e-7, 0.0001, 99999999999999.9,
              1e15, 9.999e15, -1e7, -2.5e-5, 130.38, 0.001, 1234567.0, 0.0, -0.0, 1.7976931348623157e308,
              float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", python_float_text("x").alias("t")).collect():
        assert r.t == str(r.x), (r.x, r.t)


def test_json_edge_lines_match_python(spark):
    # Made-up lines for the test: trailing text, blanks, booleans, floats and nulls.
    lines = [
        '{"tx_id": "a", "sucursal": "b", "total": 1, "timestamp": "t"} xx',
        '\t{"tx_id": "a", "sucursal": "b", "total": 1.5e300, "timestamp": "t"} ',
        '{"timestamp": null, "total": false, "sucursal": "C\\u00f3rdoba", "tx_id": null}',
        '{"tx_id": "a", "sucursal": "b", "total": 61685.00, "timestamp": "t"}',
        '{"tx_id": "a", "sucursal": "b", "total": -0, "timestamp": "t"}',
        '{"tx_id": "a", "sucursal": "b", "total": null, "timestamp": "t", "canal": "web"}',
        '{"tx_id": "a", "sucursal": "b", "timestamp": "t"}',
        '[1, 2]',
        '',
    ]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.tx_id, r.sucursal, r.total, r.timestamp, r.problem) if r.problem is None else (None,) * 4 + (r.problem,)
           for r in parse_buenos_aires_lines(df).collect()}
    assert got == {i: _expected_json(line) for i, line in enumerate(lines)}
