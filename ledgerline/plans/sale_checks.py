"""Checks that follow single sales: suspicious amounts, sales sent twice, and what became of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import NONE_TEXT, stringify
from ledgerline.operators.contract import AMOUNT_COL, VALIDATED_STAGING_SQL, annotate_contract
from ledgerline.operators.curate import GOLD_OF_ALL_DAYS_SQL, SURVIVOR_ORDER, price_in_usd
from ledgerline.operators.expand import expand_counts
from ledgerline.operators.profile import timestamp_to_micros
from ledgerline.operators.quantiles import summarize, value_counts
from ledgerline.plans.feed_reports import parse_sale_timestamp
from ledgerline.schemas import STAGING_COLUMNS

OUT_OF_SCALE_FACTOR = 100
SAME_SALE_SECONDS = 300
SAME_SALE_USD = 0.01
_INFINITY = float("inf")


def out_of_scale_amounts(staged: DataFrame, rates, factor: float = OUT_OF_SCALE_FACTOR) -> DataFrame:
    """Valid rows whose amount is over ``factor`` times the median of their day and currency, or under
    the median divided by it. NaN and infinite amounts take no part."""
    by = ("proc_date", "moneda_origen")
    amount = F.col(AMOUNT_COL)
    sales = annotate_contract(staged.select(*STAGING_COLUMNS, "proc_date")).where(F.col("valido") & (amount < _INFINITY))
    medians = summarize(value_counts(sales, amount, by), by, (0.5,)).select(*by, F.col("quantiles")[0].alias("median"))
    odd = (amount > F.col("median") * factor) | (amount < F.col("median") / factor)
    return price_in_usd(sales.join(medians, list(by)).where(odd), rates).select(
        "proc_date", stringify("id_transaccion").alias("id_transaccion"), "ciudad", "moneda_origen", "monto_original",
        amount.alias("amount"), "median", "monto_usd",
    )


def same_sale_other_id(sales: DataFrame, seconds: int = SAME_SALE_SECONDS, usd: float = SAME_SALE_USD) -> DataFrame:
    """Pairs of sales under different ids with the same city, nearly the same time and the same amount.

    ``sales`` is gold with one row per id. Only finite amounts and dates with a time of day take part.
    Times and amounts are cut into cells. The later sale of a pair stands in one cell, the earlier in every
    cell that a partner can be in (two or three as a rule), so sales meet in a plain equi-join, once, and a
    busy hour is spread over its cells.
    """
    timed = (
        sales.where((F.col("id_transaccion") != NONE_TEXT) & (F.length("fecha_compras") > 10) & (F.abs("monto_usd") < _INFINITY))
        .withColumn("at", F.floor(timestamp_to_micros(parse_sale_timestamp("fecha_compras")) / 1_000_000))
        .where("at IS NOT NULL")
    )
    # Amounts are multiples of 0.001, so half of that tells a difference within the limit from one beyond.
    limit, wide = usd + 0.0005, 4 * usd
    time_cell = lambda at: F.floor(at / (2 * seconds))
    usd_cell = lambda value: F.floor(value / wide)
    side = lambda which: [F.col(old).alias(f"{new}_{which}") for old, new in (("id_transaccion", "id"), ("at", "at"), ("monto_usd", "usd"), ("proc_date", "day"))]
    at, value = F.col("at"), F.col("monto_usd")
    first = (
        timed.select("ciudad", *side("first"), F.explode(F.sequence(time_cell(at), time_cell(at + seconds))).alias("time_cell"), value.alias("_usd"))
        .withColumn("usd_cell", F.explode(F.array_distinct(F.array(usd_cell(F.col("_usd") - limit), usd_cell(F.col("_usd") + limit)))))
        .drop("_usd")
    )
    second = timed.select("ciudad", *side("second"), time_cell(at).alias("time_cell"), usd_cell(value).alias("usd_cell"))
    apart = F.col("at_second") - F.col("at_first")
    in_order = (apart > 0) | ((apart == 0) & (F.col("id_first") < F.col("id_second")))
    pairs = first.join(second, ["ciudad", "time_cell", "usd_cell"]).where(
        in_order & (apart <= seconds) & (F.abs(F.col("usd_first") - F.col("usd_second")) <= limit)
    )
    return pairs.select("ciudad", "id_first", "id_second", apart.alias("seconds_apart"), "usd_first", "usd_second", "day_first", "day_second")


def trace_sale(staged: DataFrame, rates, ident: str | None = None) -> DataFrame:
    """For every staged row: did it reach ``gold``, was it ``rejected``, or is it a ``duplicate``?

    ``ident`` keeps the rows of one sale (``None`` as text: those without an id); the filter reaches the
    scan. Equal rows are counted first, so the many rows without an id are spread by all their values;
    of equal rows one is the survivor.
    """
    rows = staged.select("proc_date", *STAGING_COLUMNS)
    if ident is not None:
        same = F.col("id_transaccion") == ident
        rows = rows.where(same | F.col("id_transaccion").isNull() if ident == NONE_TEXT else same)
    judged = annotate_contract(rows).withColumns({c: stringify(c) for c in ("id_transaccion", "fecha_transaccion")})
    valid = judged.where("valido").groupBy("proc_date", *STAGING_COLUMNS, AMOUNT_COL).agg(F.count(F.lit(1)).alias("_copies"))
    best = F.min(F.struct(*SURVIVOR_ORDER, "ingestado_at", "monto_original")).alias("_best")
    kept = valid.groupBy("proc_date", "id_transaccion").agg(best).select("proc_date", "id_transaccion", "_best.*")
    # An id has at most one surviving row a day: small groups.
    last_day = F.max("proc_date").over(Window.partitionBy("id_transaccion"))
    kept = price_in_usd(kept, rates).withColumn("is_current", F.col("proc_date") == last_day).drop(AMOUNT_COL)
    keys = ["proc_date", *STAGING_COLUMNS]
    numbered = expand_counts(valid.drop(AMOUNT_COL).join(kept, keys, "left"), "_copies", number="_copy")
    is_gold = F.col("is_current").isNotNull() & (F.col("_copy") == 1)
    outcome = numbered.select(
        *keys, F.when(is_gold, "gold").otherwise("duplicate").alias("outcome"), F.lit(None).cast("string").alias("motivo_rechazo"),
        *(F.when(is_gold, F.col(c)).alias(c) for c in ("monto_usd", "is_current")),
    )
    rejected = judged.where("NOT valido").select(
        *keys, F.lit("rejected").alias("outcome"), "motivo_rechazo", F.lit(None).cast("double").alias("monto_usd"), F.lit(None).cast("boolean").alias("is_current")
    )
    return outcome.unionByName(rejected)


# Independent DuckDB formulations over the tables registered under their names.

OUT_OF_SCALE_AMOUNTS_SQL = f"""
WITH sales AS (SELECT * FROM ({VALIDATED_STAGING_SQL}) WHERE valido AND isfinite(_amount)),
medians AS (SELECT proc_date, moneda_origen, quantile_cont(_amount, 0.5) AS median FROM sales GROUP BY ALL)
SELECT s.proc_date, coalesce(id_transaccion, 'None'), ciudad, s.moneda_origen, monto_original, _amount, median, CAST(printf('%.3f', _amount * f) AS DOUBLE)
FROM sales s JOIN medians m ON s.proc_date = m.proc_date AND s.moneda_origen = m.moneda_origen
JOIN (SELECT codigo_moneda, min(factor_usd) AS f FROM tipo_cambio GROUP BY 1) r ON s.moneda_origen = r.codigo_moneda
WHERE _amount > 100 * median OR _amount < median / 100
"""

SAME_SALE_OTHER_ID_SQL = f"""
WITH latest AS (SELECT * FROM ({GOLD_OF_ALL_DAYS_SQL}) QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY proc_date DESC) = 1),
timed AS (
  SELECT *, TRY_CAST(replace(rtrim(fecha_compras, 'Z'), 'T', ' ') AS TIMESTAMP) AS at, CAST(monto_usd AS DECIMAL(30, 3)) AS usd
  FROM latest WHERE id_transaccion <> 'None' AND isfinite(monto_usd)
    AND regexp_full_match(fecha_compras, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z?'))
SELECT a.ciudad, a.id_transaccion, b.id_transaccion, date_diff('second', a.at, b.at), a.monto_usd, b.monto_usd, a.proc_date, b.proc_date
FROM timed a JOIN timed b ON a.ciudad = b.ciudad AND b.at BETWEEN a.at AND a.at + INTERVAL 300 SECOND AND abs(a.usd - b.usd) <= 0.010
WHERE a.at < b.at OR a.id_transaccion < b.id_transaccion
"""

TRACE_SALE_SQL = f"""
WITH judged AS (
  SELECT * REPLACE (coalesce(id_transaccion, 'None') AS id_transaccion, coalesce(fecha_transaccion, 'None') AS fecha_transaccion)
  FROM ({VALIDATED_STAGING_SQL})),
ranked AS (
  SELECT *, valido AND row_number() OVER (PARTITION BY proc_date, id_transaccion, valido
    ORDER BY fecha_transaccion, moneda_origen, ciudad, _amount, ingestado_at, monto_original) = 1 AS kept FROM judged)
SELECT proc_date, id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion, ingestado_at,
       CASE WHEN NOT valido THEN 'rejected' WHEN kept THEN 'gold' ELSE 'duplicate' END, motivo_rechazo,
       CASE WHEN kept THEN CAST(printf('%.3f', _amount * f) AS DOUBLE) END,
       CASE WHEN kept THEN proc_date = max(CASE WHEN kept THEN proc_date END) OVER (PARTITION BY id_transaccion) END
FROM ranked LEFT JOIN (SELECT codigo_moneda, min(factor_usd) AS f FROM tipo_cambio GROUP BY 1) r ON moneda_origen = codigo_moneda
"""
