"""Map each feed onto the six-string staging schema and union the feeds.

The currency is a constant per feed, never derived from the city. Santiago fields are
kept as parsed (empty as ''); Buenos Aires nulls stay null except the amount, whose
null is spelt ``None``; every Lima field is turned into text with null spelt ``None``
and doubles spelt as Python spells them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import python_float_text
from ledgerline.functions.text import NONE_TEXT, stringify
from ledgerline.schemas import FEED_CURRENCY


def _stage(df: DataFrame, id_, city, amount, date, currency: str, ingested_at: Column, keep) -> DataFrame:
    return df.select(
        id_.alias("id_transaccion"),
        city.alias("ciudad"),
        amount.alias("monto_original"),
        F.lit(currency).alias("moneda_origen"),
        date.alias("fecha_transaccion"),
        ingested_at.alias("ingestado_at"),
        *keep,
    )


def harmonize_santiago(parsed: DataFrame, ingested_at: Column, keep=()) -> DataFrame:
    return _stage(
        parsed, F.col("id_transaccion"), F.col("ciudad"), F.col("monto"), F.col("fecha"),
        FEED_CURRENCY["santiago"], ingested_at, keep,
    )


def harmonize_buenos_aires(parsed: DataFrame, ingested_at: Column, keep=()) -> DataFrame:
    return _stage(
        parsed, F.col("tx_id"), F.col("sucursal"), F.coalesce(F.col("total"), F.lit(NONE_TEXT)),
        F.col("timestamp"), FEED_CURRENCY["buenos_aires"], ingested_at, keep,
    )




def harmonize_lima(rows: DataFrame, ingested_at: Column, keep=()) -> DataFrame:
    types = dict(rows.dtypes)

    def text(name: str) -> Column:
        if types.get(name) in ("double", "float"):
            return F.coalesce(python_float_text(F.col(name).cast("double")), F.lit(NONE_TEXT))
        return stringify(name)

    return _stage(
        rows, text("transaction_id"), text("city"), text("local_value"), text("sales_date"),
        FEED_CURRENCY["lima"], ingested_at, keep,
    )


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Bag union of harmonized feeds; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)

