"""Number semantics against Python: grammar and parsing of amounts, and rounding."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.amounts import amount_is_numeric, parse_amount, round_half_even_3
from tests.pyref import parse_amount as py_parse

EDGE_TEXTS = [
    "1e999", "-1e999", "1e-400", "-1e-400", "inf", "-Infinity", "+INF", "nan", "NaN", "-nan", "+nAn",
    "1_000", " 12 ", "1d", "0x1p3", ".5", "5.", "+.5e+3", "١٢", "12_000", "", None, "1,5", "$12000",
    "12 000", "N/A", "1__0", "_1", "1_", "1e1_0", "True", "None", "\t7\n", "1.2e4", "12.500", "-0",
    "-0.0", "0", "infinity", "infinit", ".", "e5", "1e", "+-1", "1.5_5", "1_000.5_5", " 12",
]


def test_amount_grammar_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in EDGE_TEXTS], "t string")
    for r in df.select("t", amount_is_numeric("t").alias("ok"), parse_amount("t").alias("v")).collect():
        ok, value = py_parse(r.t)
        assert r.ok == ok, r.t
        if ok:
            assert (math.isnan(value) and math.isnan(r.v)) or (r.v == value and math.copysign(1, r.v) == math.copysign(1, value)), r.t
        else:
            assert r.v is None


def test_rounding_edge_cases(spark):
    # 5035 CLP at 0.0011 prints as 5.5385 but is 5.538 exactly rounded.
    cases = [(5035 * 0.0011, 5.538), (5055 * 0.0011, 5.561), (10.45 * 0.27, 2.821), (10.35 * 0.27, 2.795), (0.0625, 0.062)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r.r for r in df.select(round_half_even_3("x").alias("r")).collect()]
    assert got == [e for _, e in cases]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=0, max_value=10**9).map(lambda k: k / 2000.0),
    st.tuples(st.integers(1, 150000), st.sampled_from([0.0011, 0.00107, 0.00093, 0.2684, 0.27])).map(lambda t: t[0] * t[1]),
), min_size=1, max_size=200))
def test_rounding_matches_python_round(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round_half_even_3("x").alias("r")).collect()]
    assert got == [round(x, 3) for x in xs]
