"""Weighted minhash signatures from hashed darts.

Think of each element of a weighted set as a strip as wide as its weight, along which darts
arrive over time, one per unit of width and time on average. Where and when darts land depends
only on the element, through a hash, so two sets see the same darts wherever their strips
overlap. Each dart belongs to one of ``size`` coordinates; the signature holds the earliest dart
of every coordinate. Two sets share a coordinate's dart with a probability equal to their
weighted Jaccard similarity.

Time is cut off once a set has received enough darts to fill its coordinates, which makes the
work follow the number of elements plus ``size * log(size)``, not their product; sets with a
coordinate still empty get twice the time.
"""

from __future__ import annotations

import math

import numpy as np

from ledgerline.llm.hashing import mix64

_GAP, _WIDTH, _SEAT = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


def _unit(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _throw(cell, width, row, horizon, size, n_rows):
    """Earliest dart id per (row, coordinate) among darts that land before each row's horizon."""
    best_time = np.full(n_rows * size, np.inf)
    best = np.zeros(n_rows * size, np.uint64)
    time = np.zeros(len(cell))
    limit = horizon[row]
    dart = cell
    while len(cell):
        dart = mix64(dart + _GAP)
        time = time - np.log(_unit(dart))
        live = time <= limit
        cell, width, row, time, limit, dart = (a[live] for a in (cell, width, row, time, limit, dart))
        hit = _unit(mix64(dart ^ _WIDTH)) <= width
        seat = row[hit] * size + (mix64(dart[hit] ^ _SEAT) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-time[hit])
        seat, when, what = seat[order], time[hit][order], dart[hit][order]
        better = when < best_time[seat]
        best_time[seat[better]] = when[better]
        best[seat[better]] = what[better]
    return best.reshape(n_rows, size), np.isinf(best_time).reshape(n_rows, size).any(axis=1)


def dart_signatures(element: np.ndarray, weight: np.ndarray, row: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """Signatures (``n_rows`` x ``size``) of weighted sets given as (element hash, weight, row).

    Rows must be sorted; weights are positive. A row without elements has an all-zero signature.
    """
    weight = np.asarray(weight, np.float64)
    layers = np.ceil(weight).astype(np.int64)
    which = np.repeat(np.arange(len(element)), layers)
    layer = np.arange(len(which)) - np.repeat(np.cumsum(layers) - layers, layers)
    cell = mix64(mix64(element[which]) + layer.astype(np.uint64))
    width, row = np.minimum(weight[which] - layer, 1.0), row[which]
    total = np.bincount(row, weights=width, minlength=n_rows)
    out = np.zeros((n_rows, size), np.uint64)
    todo = np.flatnonzero(total > 0)
    darts = size * (math.log(size) + 3)
    while len(todo):
        place = np.full(n_rows, -1)
        place[todo] = np.arange(len(todo))
        own = place[row] >= 0
        found, short = _throw(cell[own], width[own], place[row[own]], darts / total[todo], size, len(todo))
        out[todo[~short]] = found[~short]
        todo = todo[short]
        darts *= 2
    return out
