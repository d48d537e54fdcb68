"""Text helpers shared by the feeds and the contract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spelling of a missing value once a field has been turned into text.
NONE_TEXT = "None"


def stringify(c) -> Column:
    """Text of a value with null spelt ``None``, as the staging and gold layers store it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NONE_TEXT))


def join_reasons(*reasons) -> Column:
    """Join the non-null rejection reasons with `` o `` in the given order; null if none."""
    joined = F.concat_ws(" o ", *[F.col(r) if isinstance(r, str) else r for r in reasons])
    return F.when(joined != F.lit(""), joined)


def encode_json(record) -> Column:
    """One JSON object per row, nulls written as null and non-ASCII text unescaped."""
    col = F.col(record) if isinstance(record, str) else record
    return F.to_json(col, {"ignoreNullFields": "false"})
