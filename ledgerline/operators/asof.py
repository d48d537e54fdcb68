"""As-of join: for every row, the entry of a history that was in force on the row's day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import broadcast_if_bounded


def join_in_force(rows: DataFrame, history: DataFrame, key: Column, day: Column, key_of: str, since: str) -> DataFrame:
    """Add to every row the latest entry of ``history`` with ``key_of`` equal to ``key`` and the date
    ``since`` on or before ``day``; nulls where there is none.

    ``history`` holds one entry per key and date. An entry is in force until the key's next one, so
    entries never overlap and no row is multiplied. Entries are listed once for every month they
    reach into, and rows meet only those of their own month: an equi-join, however long the history.
    """
    next_one = F.lead(since).over(Window.partitionBy(key_of).orderBy(since))
    last = history.agg(F.max(since)).first()[0]
    month = lambda date: F.trunc(date, "month")
    reach = F.sequence(month(F.col(since)), month(F.coalesce("_until", F.lit(last))), F.expr("INTERVAL 1 MONTH"))
    entries = history.withColumn("_until", next_one).withColumn("_month", F.explode(reach))
    entries = broadcast_if_bounded(entries)
    # Rows after the last entry meet the one still in force.
    rows = rows.withColumns({"_key": key, "_day": day}).withColumn("_row_month", month(F.least("_day", F.lit(last))))
    in_force = (
        (F.col("_key") == F.col(key_of))
        & (F.col("_row_month") == F.col("_month"))
        & (F.col(since) <= F.col("_day"))
        & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    )
    return rows.join(entries, in_force, "left").drop("_key", "_day", "_row_month", "_month", "_until")
