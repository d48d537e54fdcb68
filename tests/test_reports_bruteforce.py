"""Reports checked against plain-Python computations over the whole staged history and
feeds (regular and odd tables): exact answers where the query is exact, error bounds
where it is approximate."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from tests.compare import assert_same_rows, rows_of_spark
from tests.pyref import ALLOWED, parse_amount, verdict

FOLDERS = ["sf001", "odd_dir"]


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _valid_rows(folder: str):
    out = []
    for r in _rows(folder, "psa_history"):
        value, reason = verdict(r["monto_original"], r["ciudad"])
        if reason is None:
            out.append((r["proc_date"], _text(r["id_transaccion"]), _text(r["ciudad"]), _text(r["moneda_origen"]), _text(r["fecha_transaccion"]), value))
    return out


def _text(v):
    return "None" if v is None else v


def _sort_key(row):
    amount = row[5]
    return (row[4].encode(), row[3].encode(), row[2].encode(), (1, 0.0) if math.isnan(amount) else (0, amount))


@pytest.mark.parametrize("which", FOLDERS)
def test_dropped_duplicates(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = defaultdict(list)
    for row in _valid_rows(folder):
        groups[(row[0], row[1])].append(row)
    expected = []
    for rows in groups.values():
        rows.sort(key=_sort_key)
        expected.extend((r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows[1:])
    assert_same_rows(rows_of_spark(jobs.dropped_duplicates(spark, folder)), expected, label="dropped")


@pytest.mark.parametrize("which", FOLDERS)
def test_heavy_hitters_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    ids = Counter("None" if r["id_transaccion"] is None else r["id_transaccion"] for r in _rows(folder, "psa_history"))
    n = sum(ids.values())
    got = {r.id_transaccion: r.rows_est for r in jobs.heavy_hitter_ids(spark, folder).collect()}
    for k, c in ids.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - ids[k]) <= 0.005 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_distinct_ids_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    per_day = defaultdict(set)
    rows = Counter()
    for r in _rows(folder, "psa_history"):
        rows[r["proc_date"]] += 1
        if r["id_transaccion"] is not None:
            per_day[r["proc_date"]].add(r["id_transaccion"])
    for r in jobs.distinct_ids_approx(spark, folder).collect():
        assert r.rows == rows[r.proc_date]
        exact = len(per_day[r.proc_date])
        assert abs(r.approx_ids - exact) <= 0.05 * exact


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("which", FOLDERS)
def test_city_spelling_suggestions(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter(r["ciudad"] for r in _rows(folder, "psa_history") if r["ciudad"] is not None and r["ciudad"] not in ALLOWED)
    expected = []
    for city, n in counts.items():
        norm = city.strip().lower()
        best = min(((_levenshtein(norm, c.lower()), i, c) for i, c in enumerate(ALLOWED)))
        expected.append((city, best[2], best[0], n))
    assert_same_rows(rows_of_spark(jobs.city_spelling_suggestions(spark, folder)), expected, label="suggestions")


@pytest.mark.parametrize("which", FOLDERS)
def test_amount_text_parse(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter(r["monto_original"] for r in _rows(folder, "psa_history"))
    expected = []
    for text, n in counts.items():
        numeric, value = parse_amount(text)
        expected.append((text, numeric, value, (value > 0) if numeric else None, n))
    actual = rows_of_spark(jobs.amount_text_parse(spark, folder))
    assert_same_rows(actual, expected, digits=12, label="amount_text_parse")
    signs = {r[0]: r[2] for r in actual if r[2] is not None and r[2] == 0}
    for text, value in signs.items():
        assert math.copysign(1, value) == math.copysign(1, parse_amount(text)[1])


def _json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "other"


@pytest.mark.parametrize("which", FOLDERS)
def test_json_total_kinds(spark, request, which):
    folder = request.getfixturevalue(which)
    agg = defaultdict(lambda: [0, 0])
    for r in _rows(folder, "buenos_aires_jsonl"):
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or "total" not in obj:
            continue
        kind = _json_kind(obj["total"])
        agg[(r["proc_date"], kind)][0] += 1
        if kind == "string" and parse_amount(obj["total"])[0]:
            agg[(r["proc_date"], kind)][1] += 1
    expected = [(d, k, v[0], v[1]) for (d, k), v in agg.items()]
    assert_same_rows(rows_of_spark(jobs.json_total_kinds(spark, folder)), expected, label="kinds")


_TS = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})Z?)?")


def _micros(text):
    if not isinstance(text, str):
        return None
    m = _TS.fullmatch(text)
    if not m:
        return None
    try:
        t = dt.datetime.fromisoformat(m.group(1) + " " + (m.group(2) or "00:00:00"))
    except ValueError:
        return None
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _quantile(sorted_vals, p):
    pos = p * (len(sorted_vals) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(sorted_vals) - 1)
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


@pytest.mark.parametrize("which", FOLDERS)
def test_profile_temporal(spark, request, which):
    folder = request.getfixturevalue(which)
    per_day = defaultdict(list)
    unparsed = Counter()
    for r in _rows(folder, "buenos_aires_jsonl"):
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or "timestamp" not in obj:
            continue
        m = _micros(obj["timestamp"])
        if m is None:
            unparsed[r["proc_date"]] += 1
        else:
            per_day[r["proc_date"]].append(m)
    got = {r.proc_date: r for r in jobs.profile_temporal(spark, folder).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for day in set(per_day) | set(unparsed):
        vals = sorted(per_day[day])
        r = got[day]
        assert r.n == len(vals) and r.unparsed == unparsed[day]

        def as_ts(m):
            return epoch + dt.timedelta(microseconds=int(m))

        assert abs((r.mean - as_ts(sum(vals) / len(vals))).total_seconds()) < 1e-3
        assert r.min == as_ts(vals[0]) and r.max == as_ts(vals[-1])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert abs((q - as_ts(_quantile(vals, p))).total_seconds()) < 1e-3


def _rank_ok(sorted_vals, value, p, slack):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    target = p * len(sorted_vals)
    return value in sorted_vals[lo:hi] and (lo - slack <= target <= hi + slack)


@pytest.mark.parametrize("which", FOLDERS)
def test_profile_numeric_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    vals = sorted(r["local_value"] for r in _rows(folder, "lima_parquet") if r["local_value"] is not None and not math.isnan(r["local_value"]))
    r = jobs.profile_numeric_approx(spark, folder).collect()[0]
    assert (r.n, r.min, r.max) == (len(vals), vals[0], vals[-1])
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert _rank_ok(vals, q, p, 0.01 * len(vals))


def test_usd_percentiles_by_city_approx(spark, sf001):
    gold = rows_of_spark(jobs.curate_all_days(spark, sf001))
    per_city = defaultdict(list)
    for _, city, usd, _, _ in gold:
        if not math.isnan(usd):
            per_city[city].append(usd)
    for r in jobs.usd_percentiles_by_city_approx(spark, sf001).collect():
        vals = sorted(per_city[r.ciudad])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01 * len(vals))
        assert _rank_ok(vals, r.p90, 0.9, 0.01 * len(vals))


def test_preview_feed(spark, sf001):
    import csv

    lines = [r for r in _rows(sf001, "santiago_csv") if r["line_no"] > 1 and r["proc_date"] != "2026-06-07"]
    lines.sort(key=lambda r: (r["proc_date"], r["file_name"], r["line_no"]))
    expected = [(r["proc_date"], r["file_name"], r["line_no"], *next(csv.reader([r["line"]]))[:4]) for r in lines[:10]]
    assert [tuple(r) for r in jobs.preview_feed(spark, sf001).collect()] == expected


def test_rerun_diff_staging(spark, sf001):
    from tests.test_jobs import _feeds_of_day
    from tests.pyref import stage_lines

    day = "2026-06-03"
    old = [r for r in _rows(sf001, "psa_history") if r["proc_date"] == day]
    new = stage_lines(*_feeds_of_day(sf001, day))
    sides = defaultdict(lambda: (Counter(), Counter()))
    for r in old:
        key = "None" if r["id_transaccion"] is None else r["id_transaccion"]
        sides[key][0][(r["ciudad"], r["monto_original"], r["moneda_origen"], r["fecha_transaccion"])] += 1
    for r in new:
        key = "None" if r[0] is None else r[0]
        sides[key][1][(r[1], r[2], r[3], r[4])] += 1
    expected = [(k, sum(o.values()), sum(n.values()), o != n) for k, (o, n) in sides.items()]
    assert_same_rows(rows_of_spark(jobs.rerun_diff_staging(spark, sf001, day)), expected, label="diff")


@pytest.mark.parametrize("which", FOLDERS)
def test_quarantine_lists_exactly_the_broken_lines(spark, request, which):
    import csv

    folder = request.getfixturevalue(which)
    expected = []
    for r in _rows(folder, "santiago_csv"):
        if r["line_no"] > 1 and len(next(csv.reader([r["line"]]))) < 4:
            expected.append(("santiago", r["proc_date"], r["file_name"], r["line_no"], r["line"], "too_few_fields"))
    for r in _rows(folder, "buenos_aires_jsonl"):
        try:
            obj = json.loads(r["line"])
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            expected.append(("buenos_aires", r["proc_date"], r["file_name"], r["line_no"], r["line"], "not_json_object"))
        elif any(k not in obj for k in ("tx_id", "sucursal", "total", "timestamp")):
            expected.append(("buenos_aires", r["proc_date"], r["file_name"], r["line_no"], r["line"], "missing_key"))
    assert_same_rows(rows_of_spark(jobs.quarantine_malformed_lines(spark, folder)), expected, label="quarantine")


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    before = rows_of_spark(jobs.profile_temporal(spark, sf001)), rows_of_spark(jobs.late_arrivals(spark, sf001))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        after = rows_of_spark(jobs.profile_temporal(spark, sf001)), rows_of_spark(jobs.late_arrivals(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(after[0], before[0], label="profile_temporal")
    assert_same_rows(after[1], before[1], label="late_arrivals")


def test_gold_rerun_changes(spark, sf001):
    from tests.pyref import gold_rows, stage_lines
    from tests.test_jobs import _feeds_of_day

    day = "2026-06-03"
    rates = {r["codigo_moneda"]: r["factor_usd"] for r in _rows(sf001, "tipo_cambio")}
    old = gold_rows([r for r in _rows(sf001, "psa_history") if r["proc_date"] == day], rates)
    cols = ("id_transaccion", "ciudad", "monto_original", "moneda_origen", "fecha_transaccion")
    new = gold_rows([dict(zip(cols, r)) for r in stage_lines(*_feeds_of_day(sf001, day))], rates)

    def same(a, b):
        return a[0] == b[0] and a[2] == b[2] and (a[1] == b[1] or (math.isnan(a[1]) and math.isnan(b[1])))

    expected = []
    for ident in set(old) | set(new):
        o, n = old.get(ident), new.get(ident)
        kind = "added" if o is None else "removed" if n is None else "same" if same(o, n) else "changed"
        expected.append((ident, kind, o and o[0], n and n[0], o and o[1], n and n[1], o and o[2], n and n[2]))
    assert_same_rows(rows_of_spark(jobs.gold_rerun_changes(spark, sf001, day)), expected, label="gold changes")


@pytest.mark.parametrize("which", FOLDERS)
def test_gold_of_every_day_matches_python(spark, request, which):
    from tests.pyref import gold_rows

    folder = request.getfixturevalue(which)
    rates = {}
    for r in _rows(folder, "tipo_cambio"):
        rates.setdefault(r["codigo_moneda"], r["factor_usd"])
    by_day = defaultdict(list)
    for r in _rows(folder, "psa_history"):
        by_day[r["proc_date"]].append(r)
    expected = [
        (ident, city, usd, date, day)
        for day, rows in by_day.items()
        for ident, (city, usd, date) in gold_rows(rows, rates).items()
    ]
    assert_same_rows(rows_of_spark(jobs.curate_all_days(spark, folder)), expected, digits=9, label="gold")


@pytest.mark.parametrize("which", FOLDERS)
def test_every_staged_row_is_gold_rejected_or_dropped(spark, request, which):
    folder = request.getfixturevalue(which)
    staged = Counter(r["proc_date"] for r in _rows(folder, "psa_history"))
    gold = Counter(r.proc_date for r in jobs.curate_all_days(spark, folder).select("proc_date").collect())
    rejected = {r.proc_date: r["n"] for r in jobs.rejection_reason_counts(spark, folder).groupBy("proc_date").agg({"rejected_rows": "sum"}).withColumnRenamed("sum(rejected_rows)", "n").collect()}
    dropped = Counter(r.proc_date for r in jobs.dropped_duplicates(spark, folder).select("proc_date").collect())
    for day, n in staged.items():
        assert n == gold[day] + rejected.get(day, 0) + dropped[day], day
