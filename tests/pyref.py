"""Plain-Python statement of the contract, used as an independent oracle in tests."""

from __future__ import annotations

import csv
import json
import math

ALLOWED = ("Santiago", "Lima", "Buenos Aires")
NOT_NUMERIC = "Monto no corresponde a un formato numerico valido (float/int)"
NON_POSITIVE = "monto menor a cero"
BAD_CITY = "Ciudad no autorizada en contrato regional"


def parse_amount(text):
    """(numeric, value) of an amount text: Python's float() on ASCII-trimmed ASCII text."""
    if text is None:
        return False, None
    t = text.strip(" \t\n\x0b\x0c\r")
    if not t.isascii():
        return False, None
    try:
        return True, float(t)
    except ValueError:
        return False, None


def verdict(monto, ciudad):
    numeric, value = parse_amount(monto)
    reasons = []
    if not numeric:
        reasons.append(NOT_NUMERIC)
    elif value <= 0:
        reasons.append(NON_POSITIVE)
    if ciudad not in ALLOWED:
        reasons.append(BAD_CITY)
    return value, (" o ".join(reasons) if reasons else None)


def py_round3(x):
    return x if math.isnan(x) or math.isinf(x) else round(x, 3)


def stage_lines(santiago_lines, buenos_aires_lines, lima_rows):
    """Staged rows (without ingestion time) of one day's feeds, as the ingest job gives them."""
    out = []
    for line in santiago_lines:
        f = next(csv.reader([line]))
        out.append((f[0], f[1], f[2], "CLP", f[3]))
    for line in buenos_aires_lines:
        o = json.loads(line)
        out.append((o["tx_id"], o["sucursal"], str(o["total"]), "ARS", o["timestamp"]))
    for r in lima_rows:
        out.append(tuple(str(v) for v in (r[0], r[1], r[2])) + ("PEN", str(r[3])))
    return out


def gold_rows(staged_rows, rates):
    """Gold of staged rows of one day: (id, ciudad, monto_usd, fecha_compras) per id."""
    groups = {}
    for r in staged_rows:
        value, reason = verdict(r["monto_original"], r["ciudad"])
        if reason is not None:
            continue
        text = {k: "None" if r[k] is None else r[k] for k in ("id_transaccion", "ciudad", "moneda_origen", "fecha_transaccion")}
        key = (text["fecha_transaccion"].encode(), text["moneda_origen"].encode(), text["ciudad"].encode(),
               (1, 0.0) if math.isnan(value) else (0, value))
        best = groups.get(text["id_transaccion"])
        if best is None or key < best[0]:
            groups[text["id_transaccion"]] = (key, text, value)
    out = {}
    for ident, (_, text, value) in groups.items():
        out[ident] = (text["ciudad"], py_round3(value * rates[text["moneda_origen"]]), text["fecha_transaccion"])
    return out
