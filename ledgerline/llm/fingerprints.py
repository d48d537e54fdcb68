"""Document fingerprints by consistent weighted sampling, as plain column expressions.

A text is a weighted set: its pairs of neighbouring words, weighted by how often they occur.
For each term, hashed gamma variates turn its weight into a sampling time and a quantised weight
level (improved consistent weighted sampling). Terms are spread over bins by their hash, and each
bin keeps the sample of its earliest term. Two texts agree in a bin with a probability equal to
their generalised Jaccard similarity, so a text costs one draw per term, not one per term and bin.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.columns import let, run_starts

_SCALE = float(1 << 44)
_PLACE_AND_MARK = (0x7F << 55) | 0xFFFF


def _gamma_quantile(q: float) -> float:
    """The x below which a Gamma(2, 1) variate falls with probability q."""
    low, high = 0.0, 64.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - (1 + middle) * math.exp(-middle) < q else (low, middle)
    return (low + high) / 2


@functools.cache
def _draws() -> dict[str, list[float]]:
    """Evenly spread draws that 12 bits of a hash choose from: a gamma variate with a uniform
    shift (64 by 64 values), and the logarithm of a second gamma variate."""
    rates = [_gamma_quantile((i + 0.5) / 64) for i in range(64) for _ in range(64)]
    shifts = [(j + 0.5) / 64 for _ in range(64) for j in range(64)]
    return {
        "rate": rates,
        "shift": shifts,
        "late": [64 - r * (1 - s) for r, s in zip(rates, shifts, strict=True)],
        "log": [64 + math.log(_gamma_quantile((i + 0.5) / 4096)) for i in range(4096)],
    }


def _draw(name: str, kind: str, bits: Column) -> Column:
    """Look up a draw; whole numbers are scaled to the packed sample's time field."""
    values = _draws()[name]
    text = ",".join(str(int(v * _SCALE) >> 16 << 16 if kind == "bigint" else v) for v in values)
    return F.get(F.split(F.lit(text), ",").cast(f"array<{kind}>"), bits)


def _terms(text: Column) -> Column:
    """Sorted hashes of each word with the word after it; the last word stands alone."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")
    return F.sort_array(let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))))


def _sample(term: Column, weight: Column | None = None) -> Column:
    """One term's sample, packed so that the smallest of a bin is its earliest: the bin in bits
    55 to 61, the time in bits 16 to 54, and 16 bits that name the term and its weight level.
    A weight of one, the default, always falls on level 0."""
    first = F.shiftright(term, 16).bitwiseAND(F.lit(4095)).cast("int")
    second = F.shiftright(term, 28).bitwiseAND(F.lit(4095)).cast("int")
    place_and_mark = F.lit(_PLACE_AND_MARK)
    time = _draw("late", "bigint", first) + _draw("log", "bigint", second)
    if weight is None:
        return term.bitwiseAND(place_and_mark) + time
    rate = _draw("rate", "double", first)
    level = F.floor(F.log(weight) / rate + _draw("shift", "double", first))
    sooner = F.shiftleft((level * rate * (_SCALE / 65536)).cast("bigint"), 16)
    return term.bitwiseXOR((level * 40503).bitwiseAND(F.lit(0xFFFF))).bitwiseAND(place_and_mark) + time - sooner


def _repeated(terms: Column) -> Column:
    """Samples of the terms that occur more than once, at their whole weight."""
    again = F.filter(terms, lambda x, i: x == F.get(terms, i + 1))
    return let(
        again,
        lambda t: let(
            run_starts(t, lambda a, b: a == b),
            lambda at: F.transform(at, lambda p, j: _sample(F.get(t, p), F.coalesce(F.get(at, j + 1), F.size(t)) - p + 1)),
        ),
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: an array with ``bin * 65536 + sample`` for every bin in use.

    Equal texts have equal fingerprints; letter case and the kind of white space do not count.
    A null text counts as empty, and a text without words as one empty word.
    """
    # A repeated term also appears as if it occurred once; its whole weight is never later.
    samples = let(_terms(text), lambda t: F.concat(F.transform(t, lambda x: _sample(x)), _repeated(t)))
    return let(
        F.array_prepend(F.sort_array(samples), F.lit(1 << 62)),
        lambda s: F.transform(
            F.filter(s, lambda x, i: x.bitwiseXOR(F.get(s, i - 1)) >= F.lit(1 << 55)),
            lambda x: (F.shiftleft(F.shiftright(x, 55), 16) + x.bitwiseAND(F.lit(0xFFFF))).cast("int"),
        ),
    )


def as_text(print_: Column) -> Column:
    """A fingerprint as a string: six hexadecimal digits for each bin in use."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in use on either side whose samples agree, from 0 to 1.

    It estimates the generalised Jaccard similarity of the two texts. Two empty fingerprints are
    alike (1), an empty one is unlike any other (0).
    """
    bins = F.size(
        F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16)))
    )
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(bins, F.lit(1)))
