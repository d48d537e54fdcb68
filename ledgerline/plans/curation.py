"""Curation job: a staged day (or all of them) into gold and dead letters.

Plan of one day's gold: scan the day's partition, validate (projection + filter), one
aggregation by transaction id with a map-side partial step, a broadcast lookup of the
(checked, small) rate table, projection, write. The dead letters are a second scan of
the same partition with the opposite filter; no shuffle at all.

Gold is written first. It is the side that can fail (a surviving row whose currency has no
rate); if it does, both the day's gold and its dead letters stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import calendar_date, processing_date
from ledgerline.functions.text import NONE_TEXT
from ledgerline.operators.contract import annotate_contract
from ledgerline.operators.corrections import join_corrections
from ledgerline.operators.curate import (
    GOLD_OF_ALL_DAYS_SQL,
    SURVIVORS_PRICED_SQL,
    curate,
    dead_letters,
    gold_projection,
    keep_first_per_id,
    price_at_daily_rates,
    price_in_usd,
    valid_rows,
)
from ledgerline.operators.expand import expand_counts
from ledgerline.schemas import ERRORS_DIR, GOLD_DIR, GOLD_SCHEMA_WITH_DAY, STAGING_COLUMNS, STAGING_DIR
from ledgerline.sources.layers import (
    LAYER_SCHEMAS,
    read_layer,
    read_partition,
    read_staging_day,
    replace_days,
    replace_partition,
)

DAY = ("proc_date",)


def curate_day(
    spark: SparkSession,
    root: str,
    day: str,
    rates,
    dedup: bool = True,
    reject_non_finite: bool = False,
) -> DataFrame:
    """Curate ``root/psa/proc_date=day`` into ``root/gold`` and ``root/errors`` for that day.

    Fails when the day was never staged, or when a surviving row's currency has no rate
    or conflicting rates. Returns the day's gold as written.
    """
    day = processing_date(day)
    staged = read_staging_day(spark, root, day)
    gold = curate(staged, rates, dedup=dedup, reject_non_finite=reject_non_finite)
    letters = dead_letters(staged, reject_non_finite=reject_non_finite)
    replace_partition(gold, root, GOLD_DIR, day)
    replace_partition(letters, root, ERRORS_DIR, day)
    return read_partition(spark, root, GOLD_DIR, day)


def publish_all_days(spark: SparkSession, root: str, staged: DataFrame, gold: DataFrame, letters: DataFrame) -> DataFrame:
    """Replace the gold and dead letters of every staged day; returns all gold as written.

    One job per layer. Gold comes first, and its days are swapped in only when its job commits, so a
    failure (a surviving row without a rate) changes no day at all. Days whose new gold or dead
    letters are empty are cleared explicitly. ``gold`` may have columns beyond the layer's own.
    """
    extra = tuple(f for f in gold.schema if f.name not in GOLD_SCHEMA_WITH_DAY.names)
    replace_days(gold, root, GOLD_DIR, tuple(f.name for f in extra))
    replace_days(letters, root, ERRORS_DIR)
    staged_days = staged.select("proc_date").distinct()
    for layer in (GOLD_DIR, ERRORS_DIR):
        written = read_layer(spark, root, layer).select("proc_date").distinct()
        empty = spark.createDataFrame([], LAYER_SCHEMAS[layer])
        for row in staged_days.join(written, "proc_date", "left_anti").collect():
            replace_partition(empty, root, layer, row.proc_date)
    return read_layer(spark, root, GOLD_DIR, extra)


def curate_all_days(spark: SparkSession, root: str, rates, staged: DataFrame | None = None) -> DataFrame:
    """Recurate every staged day at once (for example after the rate table changed).

    ``staged`` defaults to the whole staging layer under ``root``; any frame of staged
    rows with ``proc_date`` will do, so an existing staging table is curated in place
    rather than copied first. Deduplication stays within each day (grouping by day and id).
    """
    staged = _staged_rows(spark, root, staged)
    return publish_all_days(spark, root, staged, curate(staged, rates, by=DAY), dead_letters(staged, keep=DAY))


def curate_at_daily_rates(spark: SparkSession, root: str, daily_rates: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """:func:`curate_all_days` with each sale at the rate in force on its own day.

    The sale's day is the date its survivor's ``fecha_transaccion`` begins with, else its
    ``proc_date``. ``fecha_tasa`` tells since when the rate was in force. A surviving sale from before
    the first rate of its currency fails the run.
    """
    staged = _staged_rows(spark, root, staged)
    survivors = keep_first_per_id(valid_rows(annotate_contract(staged), keep=DAY), DAY)
    day = F.coalesce(calendar_date("fecha_transaccion"), calendar_date("proc_date"))
    gold = gold_projection(price_at_daily_rates(survivors, daily_rates, day), keep=("fecha_tasa", *DAY))
    return publish_all_days(spark, root, staged, gold, dead_letters(staged, keep=DAY))


def curate_with_corrections(spark: SparkSession, root: str, rates, corrections: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """:func:`curate_all_days` over the staged sales as the branches corrected them since.

    ``corregida`` tells whether a correction belongs to the sale. Staging itself stays as it was.
    """
    corrected = join_corrections(_staged_rows(spark, root, staged), corrections)
    # All rows of one id and day are corrected or none is, so the flag does not split a group.
    gold = curate(corrected, rates, by=("corregida", *DAY))
    return publish_all_days(spark, root, corrected, gold, dead_letters(corrected, keep=DAY))


def curate_with_lasting_ids(spark: SparkSession, root: str, rates, staged: DataFrame | None = None) -> DataFrame:
    """:func:`curate_all_days`, but a day's sales without an id no longer share one row.

    ``id_venta`` is the sale's id. A sale without one gets an id made from its currency, city, date
    text and amount, and from its number among the day's sales alike in these; the same sale staged on
    another day gets the same id. Rows equal in every column are one sale stored twice.
    """
    staged = _staged_rows(spark, root, staged)
    without_id = F.coalesce("id_transaccion", F.lit(NONE_TEXT)) == NONE_TEXT
    named = keep_first_per_id(valid_rows(annotate_contract(staged.where(~without_id)), keep=DAY), DAY)
    sales = valid_rows(annotate_contract(staged.where(without_id).distinct()), keep=DAY)
    alike = [c for c in sales.columns if c not in ("id_transaccion", *DAY)]
    counted = sales.groupBy(*sales.columns).agg(F.count("*").alias("_alike"))
    unnamed = expand_counts(counted, "_alike", number="_number")
    made_up = F.concat_ws("-", F.lit("SIN-ID"), F.left(F.sha2(F.to_json(F.struct(*alike)), 256), F.lit(32)), F.col("_number"))
    rows = named.withColumn("id_venta", F.col("id_transaccion")).unionByName(unnamed.withColumn("id_venta", made_up).drop("_number"))
    gold = gold_projection(price_in_usd(rows, rates), keep=("id_venta", *DAY))
    return publish_all_days(spark, root, staged, gold, dead_letters(staged, keep=DAY))


def _staged_rows(spark: SparkSession, root: str, staged: DataFrame | None) -> DataFrame:
    return (read_layer(spark, root, STAGING_DIR) if staged is None else staged).select(*STAGING_COLUMNS, *DAY)


# Independent DuckDB formulations over the tables registered under their names.

AT_DAILY_RATES_SQL = f"""
SELECT id_transaccion, ciudad, CAST(printf('%.3f', _amount * f) AS DOUBLE) AS monto_usd, fecha_transaccion AS fecha_compras,
       vigente_desde AS fecha_tasa, proc_date
FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(fecha_transaccion[1:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              THEN TRY_CAST(fecha_transaccion[1:10] AS DATE) END, CAST(proc_date AS DATE)) AS day
      FROM ({SURVIVORS_PRICED_SQL})) s
ASOF LEFT JOIN (SELECT DISTINCT codigo_moneda, vigente_desde, factor_usd AS f, CAST(vigente_desde AS DATE) AS since FROM tipo_cambio_diario) r
  ON s.moneda_origen = r.codigo_moneda AND s.day >= r.since
"""

_CORRECTED_SQL = """(
  SELECT p.id_transaccion, coalesce(c.ciudad, p.ciudad) AS ciudad, coalesce(c.monto_original, p.monto_original) AS monto_original,
         moneda_origen, fecha_transaccion, ingestado_at, p.proc_date
  FROM psa_history p LEFT JOIN (
    SELECT DISTINCT * FROM correcciones WHERE id_transaccion <> 'None'
    QUALIFY rank() OVER (PARTITION BY id_transaccion, proc_date ORDER BY enviado_at DESC) = 1) c
  ON p.id_transaccion = c.id_transaccion AND p.proc_date = c.proc_date)"""

WITH_CORRECTIONS_SQL = f"""
SELECT id_transaccion, ciudad, monto_usd, fecha_compras,
       (id_transaccion, proc_date) IN (SELECT (id_transaccion, proc_date) FROM correcciones WHERE id_transaccion <> 'None') AS corregida, proc_date
FROM ({GOLD_OF_ALL_DAYS_SQL.replace("FROM psa_history", f"FROM {_CORRECTED_SQL}")})
"""
