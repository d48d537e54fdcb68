"""Curation operators: valid rows, one survivor per id, US-dollar pricing, dead letters.

Deduplication keeps, per transaction id (and per staged day), the first valid row by
ascending ``fecha_transaccion``, ``moneda_origen``, ``ciudad`` and parsed amount (NaN
last). It is written as a ``min`` over a struct, i.e. a hash/sort aggregation with a
map-side partial step: a hot id (sales sent without id all share ``None``) collapses to
one row per map task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import convert_usd
from ledgerline.functions.clock import calendar_date
from ledgerline.functions.text import stringify
from ledgerline.operators.asof import join_in_force
from ledgerline.operators.contract import AMOUNT_COL, VALIDATED_STAGING_SQL, annotate_contract
from ledgerline.operators.joins import broadcast_if_bounded
from ledgerline.schemas import STAGING_COLUMNS

SURVIVOR_ORDER = ("fecha_transaccion", "moneda_origen", "ciudad", AMOUNT_COL)


def valid_rows(annotated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid rows as the curation job sees them: text fields with null spelt ``None``.

    Columns: ``keep`` (e.g. ``proc_date``), ``id_transaccion``, ``ciudad``,
    ``moneda_origen``, ``fecha_transaccion`` and the parsed amount ``monto_num``.
    """
    return annotated.filter(F.col("valido")).select(
        *keep,
        stringify("id_transaccion").alias("id_transaccion"),
        stringify("ciudad").alias("ciudad"),
        stringify("moneda_origen").alias("moneda_origen"),
        stringify("fecha_transaccion").alias("fecha_transaccion"),
        F.col(AMOUNT_COL),
    )


def keep_first_per_id(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One survivor per (``by``..., ``id_transaccion``): the smallest by the pinned order."""
    survivor = F.min(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("_s")
    return valid.groupBy(*by, "id_transaccion").agg(survivor).select(
        *by, "id_transaccion", *[F.col(f"_s.{c}").alias(c) for c in SURVIVOR_ORDER]
    )


def rate_table(rates: DataFrame) -> DataFrame:
    """One row per currency code: its factor and how many distinct factors the table holds.

    Identical repeated rows count once; codes are compared exactly.
    """
    return rates.groupBy("codigo_moneda").agg(
        F.min("factor_usd").alias("factor_usd"),
        F.count_distinct("factor_usd").alias("n_factors"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("factor_usd").isNull() | F.isnan("factor_usd")).alias("has_bad_factor"),
    )


def checked_rates(rates: DataFrame) -> DataFrame:
    """The rate table as ``(codigo_moneda, factor_usd)``; reading it fails on a conflict,
    a missing factor or a factor that is not a number."""
    table = rate_table(rates)
    guard = (
        F.when(
            F.col("n_factors") > 1,
            F.raise_error(F.concat(F.lit("conflicting rates for currency "), F.col("codigo_moneda"))),
        )
        .when(
            F.col("has_bad_factor"),
            F.raise_error(F.concat(F.lit("missing or non-numeric rate for currency "), F.col("codigo_moneda"))),
        )
        .otherwise(F.lit(True))
    )
    # As a filter that the optimizer may not move, the check runs whatever columns are kept.
    pinned = F.spark_partition_id() >= F.lit(0)
    return table.filter(pinned & guard.cast("boolean")).select("codigo_moneda", "factor_usd")


def _usd(amount: Column, factor: Column, n_factors: Column, currency: Column) -> Column:
    missing = F.raise_error(F.concat(F.lit("no rate for currency "), stringify(currency)))
    conflict = F.raise_error(F.concat(F.lit("conflicting rates for currency "), currency))
    return (
        F.when(n_factors.isNull() | factor.isNull(), missing)
        .when(n_factors > 1, conflict)
        .otherwise(convert_usd(amount, factor))
        .cast("double")
    )


class RateLookup:
    """The rate table prepared for lookups: one row per code with its factor and number
    of distinct factors, marked for broadcast once its size has been checked.

    Preparing it once per run saves the size check (a small Spark job) on every use.
    """

    def __init__(self, rates: DataFrame):
        self.table = broadcast_if_bounded(rate_table(rates).select("codigo_moneda", "factor_usd", "n_factors"))


def rate_lookup(rates) -> RateLookup:
    return rates if isinstance(rates, RateLookup) else RateLookup(rates)


def price_in_usd(rows: DataFrame, rates) -> DataFrame:
    """Add ``monto_usd`` = amount x factor of ``moneda_origen``, rounded to 3 decimals.

    A many-to-one lookup: the rate table (a DataFrame or a prepared :class:`RateLookup`)
    is broadcast when its size is checked small, and a row whose currency has no rate (or
    conflicting rates) fails the job when its amount is computed.
    """
    table = rate_lookup(rates).table
    joined = rows.join(table, rows["moneda_origen"] == table["codigo_moneda"], "left")
    return joined.withColumn(
        "monto_usd",
        _usd(F.col(AMOUNT_COL), F.col("factor_usd"), F.col("n_factors"), F.col("moneda_origen")),
    ).drop("codigo_moneda", "factor_usd", "n_factors")


def price_at_daily_rates(rows: DataFrame, daily_rates: DataFrame, day: Column) -> DataFrame:
    """Add ``monto_usd`` at the rate of ``moneda_origen`` in force on ``day``, and ``fecha_tasa``, the
    day since when it was in force. Later rates never count; a row before the first rate fails."""
    rates = daily_rates.groupBy("codigo_moneda", "vigente_desde").agg(
        F.min("factor_usd").alias("factor_usd"), F.count_distinct("factor_usd").alias("n_factors")
    )
    rates = rates.withColumn("_since", calendar_date("vigente_desde")).where("_since IS NOT NULL")
    joined = join_in_force(rows, rates, F.col("moneda_origen"), day, "codigo_moneda", "_since")
    usd = _usd(F.col(AMOUNT_COL), F.col("factor_usd"), F.col("n_factors"), F.col("moneda_origen"))
    return joined.select(*rows.columns, usd.alias("monto_usd"), F.col("vigente_desde").alias("fecha_tasa"))


def gold_projection(priced: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The four curated columns (plus ``keep``): the date is published as ``fecha_compras``."""
    return priced.select(
        "id_transaccion",
        "ciudad",
        "monto_usd",
        F.col("fecha_transaccion").alias("fecha_compras"),
        *keep,
    )


def curate(
    staged: DataFrame,
    rates,
    by: Sequence[str] = (),
    dedup: bool = True,
    reject_non_finite: bool = False,
) -> DataFrame:
    """Gold rows of staged rows: validate, keep one row per id within ``by``, price in USD.

    ``by=("proc_date",)`` curates many staged days at once while keeping each day's
    deduplication to itself, exactly as separate daily runs would.
    """
    annotated = annotate_contract(staged, reject_non_finite)
    valid = valid_rows(annotated, keep=by)
    survivors = keep_first_per_id(valid, by) if dedup else valid
    return gold_projection(price_in_usd(survivors, rates), keep=by)


def dead_letters(staged: DataFrame, keep: Sequence[str] = (), reject_non_finite: bool = False) -> DataFrame:
    """Every rejected staged row, untouched, with the joined reasons; never deduplicated."""
    annotated = annotate_contract(staged, reject_non_finite)
    return annotated.filter(~F.col("valido")).select(
        F.struct(*[F.col(c) for c in STAGING_COLUMNS]).alias("raw_record"),
        "motivo_rechazo",
        *keep,
    )


# Independent DuckDB formulation: valid rows with text fields (null as 'None') and the parsed amount.
VALID_ROWS_SQL = f"""
SELECT proc_date,
       coalesce(id_transaccion, 'None') AS id_transaccion,
       coalesce(ciudad, 'None') AS ciudad,
       coalesce(moneda_origen, 'None') AS moneda_origen,
       coalesce(fecha_transaccion, 'None') AS fecha_transaccion,
       _amount
FROM ({VALIDATED_STAGING_SQL}) WHERE valido
"""

# Independent DuckDB formulation: the survivor of every (day, id) with its rate lookup.
SURVIVORS_PRICED_SQL = f"""
SELECT v.*, r.factor_usd,
       CAST(printf('%.3f', v._amount * r.factor_usd) AS DOUBLE) AS monto_usd
FROM (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY proc_date, id_transaccion
                                 ORDER BY fecha_transaccion, moneda_origen, ciudad, _amount) AS _rn
    FROM ({VALID_ROWS_SQL})
  ) WHERE _rn = 1
) v
LEFT JOIN (SELECT codigo_moneda, min(factor_usd) AS factor_usd FROM tipo_cambio GROUP BY 1) r
  ON v.moneda_origen = r.codigo_moneda
"""

# Independent DuckDB formulation: gold of every staged day, each day curated on its own.
GOLD_OF_ALL_DAYS_SQL = f"""
SELECT id_transaccion, ciudad, monto_usd, fecha_transaccion AS fecha_compras, proc_date
FROM ({SURVIVORS_PRICED_SQL})
"""
