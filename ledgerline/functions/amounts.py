"""Number semantics of the sales contract, as Column expressions.

Amounts are staged as text. The contract reads a text as a number when, after trimming
ASCII blanks, it is an optional sign followed by nan, inf or infinity (any case), or by
a decimal with optional point, fraction and exponent, where single underscores may sit
between digits. Spark's own string-to-double cast disagrees with that grammar (it takes
``1d`` and ``0x1p3`` and refuses ``1_000`` and ``-nan``), so the grammar is checked by a
regular expression first and only matching texts are cast.

US-dollar amounts are rounded to three decimals from the exact binary value of the
product, ties to even. Spark's ``round`` rounds the shortest decimal spelling instead
(``5035 * 0.0011`` prints as ``5.5385``: exact rounding gives 5.538, ``round`` 5.539),
so the rounding here settles apparent ties with the exact error of ``x * 1000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with single underscores between them (possessive to keep long texts linear).
_DIGITS = "[0-9](?:_?[0-9])*+"
AMOUNT_PATTERN = (
    "^[+-]?(?:(?i:nan|inf|infinity)"
    f"|(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)\\z"
)

_JAVA_EXPONENT = "^-?([0-9])\\.([0-9]+)E(-?[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII blanks as a character set for trimming (no regular expression needed).
_BLANK_CHARS = " \t\n\x0b\x0c\r"


def trim_blanks(text) -> Column:
    """Remove leading and trailing ASCII blanks."""
    return F.btrim(_col(text), F.lit(_BLANK_CHARS))


def numeric_trimmed(trimmed) -> Column:
    """Grammar check of an already trimmed amount text; false for null."""
    return F.coalesce(_col(trimmed).rlike(AMOUNT_PATTERN), F.lit(False))


def value_of_trimmed(trimmed) -> Column:
    """The double of an already trimmed text that passed the grammar check."""
    cleaned = F.replace(_col(trimmed), F.lit("_"), F.lit(""))
    return F.when(F.lower(cleaned).endswith("nan"), F.lit(float("nan"))).otherwise(cleaned.try_cast("double"))


def amount_is_numeric(text) -> Column:
    """True when the text is a number under the contract's grammar; false for null."""
    return numeric_trimmed(trim_blanks(text))


def parse_amount(text) -> Column:
    """The double a numeric amount text stands for; null when it is not numeric.

    Overflow gives an infinity of the written sign, underflow a zero of that sign, and any
    spelling of nan gives NaN.
    """
    trimmed = trim_blanks(text)
    return F.when(numeric_trimmed(trimmed), value_of_trimmed(trimmed))


def round_half_even_3(x) -> Column:
    """Round a double to 3 decimals from its exact binary value, ties to even.

    ``y = x * 1000`` is rounded; Dekker's split of ``x`` gives the exact error of that
    product, which decides the direction whenever ``y`` lands exactly on a half. NaN,
    infinities and magnitudes from 2**43 (where doubles are more than 0.001 apart) are
    returned unchanged.
    """
    x = _col(x)
    y = x * F.lit(1000.0)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    err = (hi * F.lit(1000.0) - y) + (x - hi) * F.lit(1000.0)
    is_half = (y - F.floor(y).cast("double")) == F.lit(0.5)
    return (
        F.when(F.isnan(x) | (F.abs(x) >= F.lit(float(2**43))), x)
        .when(is_half & (err != F.lit(0.0)), (y + F.signum(err) * F.lit(0.5)) / F.lit(1000.0))
        .otherwise(F.rint(y) / F.lit(1000.0))
    )


def convert_usd(amount, factor) -> Column:
    """US dollars of a local amount: the double product, rounded as :func:`round_half_even_3`."""
    return round_half_even_3(_col(amount) * _col(factor))


def python_float_text(x) -> Column:
    """Spell a double the way Python's ``str(float)`` does.

    Spark writes ``1.0E7`` and ``NaN`` where Python writes ``10000000.0`` and ``nan``;
    staged amounts carry Python's spelling, so doubles from the feeds are re-spelt. Both
    use the shortest digits that round-trip; only the layout differs: Python keeps
    positional notation for decimal exponents -4 to 15 and writes ``1e-05`` or
    ``1.5e+16`` outside that range, Spark switches outside -3 to 6.
    """
    x = _col(x)
    java = x.cast("string")
    lead = F.regexp_extract(java, _JAVA_EXPONENT, 1)
    frac = F.regexp_extract(java, _JAVA_EXPONENT, 2)
    exp = F.regexp_extract(java, _JAVA_EXPONENT, 3).cast("int")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    # Significant digits without trailing zeros, at least one digit.
    digits = F.regexp_replace(F.concat(lead, frac), "(?<=[0-9])0+$", "")
    ndig = F.length(digits)
    positional_big = F.concat(
        sign,
        F.when(ndig > exp + 1, digits.substr(F.lit(1), exp + 1)).otherwise(F.rpad(digits, exp + 1, "0")),
        F.lit("."),
        F.when(ndig > exp + 1, digits.substr(exp + 2, F.lit(400))).otherwise(F.lit("0")),
    )
    positional_small = F.concat(sign, F.lit("0.000"), digits)
    scientific = F.concat(
        sign,
        digits.substr(F.lit(1), F.lit(1)),
        F.when(ndig > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(400)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    with_exponent = (
        F.when((exp >= 7) & (exp < 16), positional_big)
        .when(exp == -4, positional_small)
        .otherwise(scientific)
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(java.contains("E"), with_exponent)
        .otherwise(java)
    )
