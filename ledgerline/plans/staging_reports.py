"""Reports over the staging layer (all days at once): contract outcomes, volumes, skew.

All of them are single-pass aggregations over the staged rows with map-side partial
aggregation, so a hot key (the ``None`` id of sales sent without id) is combined per map
task before any shuffle. None collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import amount_is_numeric, parse_amount
from ledgerline.functions.text import stringify
from ledgerline.operators.contract import AMOUNT_COL, annotate_contract, city_ok
from ledgerline.operators.contract import VALIDATED_STAGING_SQL as _V
from ledgerline.operators.curate import VALID_ROWS_SQL as _VALID
from ledgerline.operators.curate import keep_first_per_id, valid_rows
from ledgerline.operators.expand import expand_counts
from ledgerline.operators.joins import broadcast_if_bounded
from ledgerline.schemas import ALLOWED_CITIES, HOME_CITY

# Share of all staged rows above which an id is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
# Relative standard deviation of the distinct-id sketch (HyperLogLog++).
DISTINCT_IDS_RSD = 0.01


def rejection_reason_counts(staged: DataFrame) -> DataFrame:
    """``proc_date, motivo_rechazo, rejected_rows`` over rejected staged rows."""
    return (
        annotate_contract(staged)
        .filter(~F.col("valido"))
        .groupBy("proc_date", "motivo_rechazo")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    )


def daily_reconciliation(staged: DataFrame) -> DataFrame:
    """Per day: ``staged = gold + rejected + dropped_duplicates``.

    ``gold`` is the number of distinct ids (null read as ``None``) among valid rows, i.e.
    the number of gold rows the curation job writes. One scan and one grouped aggregation.
    """
    annotated = annotate_contract(staged)
    valid_id = F.when(F.col("valido"), stringify("id_transaccion"))
    return (
        annotated.groupBy("proc_date")
        .agg(
            F.count(F.lit(1)).alias("staged"),
            F.count(F.when(F.col("valido"), F.lit(1))).alias("valid"),
            F.count(F.when(~F.col("valido"), F.lit(1))).alias("rejected"),
            F.count_distinct(valid_id).alias("gold"),
        )
        .withColumn("dropped_duplicates", F.col("valid") - F.col("gold"))
    )


def duplicate_ids_report(staged: DataFrame) -> DataFrame:
    """Ids with two or more valid rows on one day: row count and distinct parsed amounts."""
    valid = valid_rows(annotate_contract(staged), keep=("proc_date",))
    return (
        valid.groupBy("proc_date", "id_transaccion")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_distinct(F.col(AMOUNT_COL)).alias("distinct_amounts"),
        )
        .filter(F.col("valid_rows") >= 2)
    )


def dropped_duplicates(staged: DataFrame) -> DataFrame:
    """Every valid row that deduplication discards (all valid rows minus one survivor).

    Rows are first counted per full tuple (day, id, city, currency, date, amount); the
    survivor tuple of each (day, id) comes from the same counts. Joining on the full tuple
    spreads even the hottest id over many keys, and each tuple's losers are re-expanded
    from its count in bounded chunks over many tasks, so no group is ever gathered whole
    into one task.
    """
    cols = ("proc_date", "id_transaccion", "ciudad", "moneda_origen", "fecha_transaccion", AMOUNT_COL)
    valid = valid_rows(annotate_contract(staged), keep=("proc_date",))
    tuples = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    survivors = keep_first_per_id(tuples, by=("proc_date",)).withColumn("_survivor", F.lit(True))
    marked = tuples.join(survivors, list(cols), "left")
    losers = marked.select(
        *cols,
        (F.col("n") - F.when(F.col("_survivor"), F.lit(1)).otherwise(F.lit(0))).alias("n_lost"),
    ).filter(F.col("n_lost") > 0)
    out = losers.select(
        *[c for c in cols if c != AMOUNT_COL],
        F.col(AMOUNT_COL).alias("monto_original"),
        "n_lost",
    )
    return expand_counts(out, "n_lost")


def staging_counts_by_day(staged: DataFrame) -> DataFrame:
    """Per day and currency: rows, distinct non-null ids, first and last ingestion time."""
    return staged.groupBy("proc_date", "moneda_origen").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_transaccion").alias("distinct_ids"),
        F.min("ingestado_at").alias("first_ingested"),
        F.max("ingestado_at").alias("last_ingested"),
    )


def distinct_ids_approx(staged: DataFrame, rsd: float = DISTINCT_IDS_RSD) -> DataFrame:
    """Per day: exact row count and a HyperLogLog++ estimate of distinct non-null ids."""
    return staged.groupBy("proc_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id_transaccion", rsd).alias("approx_ids"),
    )


def heavy_hitter_ids(staged: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Ids (null read as ``None``) holding at least ``share`` of all staged rows, with exact
    row counts.

    Candidates come from a frequent-items summary (Karp, Schenker and Papadimitriou)
    at a quarter of the share: every map task keeps at most ``4 / share`` counters and the
    merged summary lists every id above that support, so the candidate list has a proven
    bound and can be broadcast. Only candidate rows are then counted exactly; the total is
    a scalar subquery. No shuffle ever carries one row per distinct id.
    """
    ids = staged.select(stringify("id_transaccion").alias("id_transaccion"))
    summary = ids.stat.freqItems(["id_transaccion"], share / 4)
    candidates = summary.select(F.explode("id_transaccion_freqItems").alias("id_transaccion"))
    total = ids.select(F.count(F.lit(1))).scalar()
    return (
        ids.join(F.broadcast(candidates), "id_transaccion", "left_semi")
        .groupBy("id_transaccion")
        .agg(F.count(F.lit(1)).alias("rows_est"))
        .filter(F.col("rows_est") >= total * F.lit(share))
    )


def late_arrivals(staged: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Staged rows whose transaction date is ``min_lag_days`` or more before their staging day.

    The date is read from the first ten characters when they form a real calendar date
    ``YYYY-MM-DD``; other spellings are left out.
    """
    head = F.substring(F.col("fecha_transaccion"), 1, 10)
    tx_date = F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    lag = F.datediff(F.to_date("proc_date"), tx_date)
    return (
        staged.select("proc_date", "moneda_origen", lag.alias("lag_days"))
        .filter(F.col("lag_days") >= min_lag_days)
        .groupBy("proc_date", "moneda_origen", "lag_days")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


def amount_parse_failures(staged: DataFrame) -> DataFrame:
    """Distinct non-numeric amount texts per currency, with how many also fail the city rule."""
    return (
        staged.filter(~amount_is_numeric("monto_original"))
        .groupBy("moneda_origen", "monto_original")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(~city_ok(F.col("ciudad")), F.lit(1))).alias("also_bad_city"),
        )
    )


def amount_text_parse(staged: DataFrame) -> DataFrame:
    """Each distinct staged amount text with the number it stands for under the grammar.

    Texts are grouped first, so each distinct text is parsed once.
    """
    texts = staged.groupBy("monto_original").agg(F.count(F.lit(1)).alias("rows"))
    amount = parse_amount("monto_original")
    numeric = amount_is_numeric("monto_original")
    return texts.select(
        "monto_original",
        numeric.alias("numeric"),
        amount.alias("amount"),
        # Spark orders NaN above every number, so NaN is excluded explicitly.
        F.when(numeric, ~F.isnan(amount) & (amount > F.lit(0.0))).alias("positive"),
        "rows",
    )


def _unicode_trim_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, "(?U)^\\s+|\\s+$", ""))


def city_spelling_report(staged: DataFrame) -> DataFrame:
    """Rejected city values per currency, and whether trimming and lower-casing would fix them."""
    allowed_lower = [c.lower() for c in ALLOWED_CITIES]
    return (
        staged.filter(~city_ok(F.col("ciudad")))
        .groupBy("moneda_origen", "ciudad")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .withColumn("fixable", F.coalesce(_unicode_trim_lower(F.col("ciudad")).isin(*allowed_lower), F.lit(False)))
    )


def city_spelling_suggestions(staged: DataFrame) -> DataFrame:
    """For each distinct rejected, non-null city: the nearest allowed city by edit distance.

    Distances are computed once per distinct value (after grouping), on the trimmed,
    lower-cased text; ties go to the allowed cities in their listed order.
    """
    values = (
        staged.filter(F.col("ciudad").isNotNull() & ~city_ok(F.col("ciudad")))
        .groupBy("ciudad")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    norm = _unicode_trim_lower(F.col("ciudad"))
    candidates = F.array(
        *[
            F.struct(F.levenshtein(norm, F.lit(city.lower())).alias("distance"), F.lit(i).alias("rank"), F.lit(city).alias("suggestion"))
            for i, city in enumerate(ALLOWED_CITIES)
        ]
    )
    best = F.array_min(candidates)
    return values.select(
        "ciudad",
        best["suggestion"].alias("suggestion"),
        best["distance"].cast("int").alias("distance"),
        "rows",
    )


def cross_city_rows(staged: DataFrame) -> DataFrame:
    """Valid rows whose allowed city is not the home city of the feed's currency."""
    home = F.create_map(*[F.lit(x) for kv in HOME_CITY.items() for x in kv])
    valid = annotate_contract(staged).filter(F.col("valido"))
    home_city = home[F.col("moneda_origen")]
    return (
        valid.filter(home_city.isNull() | (F.col("ciudad") != home_city))
        .groupBy("proc_date", "moneda_origen", "ciudad")
        .agg(F.count(F.lit(1)).alias("valid_rows"))
    )


def missing_rate_check(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day and currency of valid rows: their count and whether the rate table covers it."""
    codes = broadcast_if_bounded(rates.select(F.col("codigo_moneda")).distinct().withColumn("_has", F.lit(True)))
    counts = (
        annotate_contract(staged)
        .filter(F.col("valido"))
        .groupBy("proc_date", "moneda_origen")
        .agg(F.count(F.lit(1)).alias("valid_rows"))
    )
    joined = counts.join(codes, counts["moneda_origen"] == codes["codigo_moneda"], "left")
    return joined.select(
        "proc_date", "moneda_origen", "valid_rows", F.coalesce(F.col("_has"), F.lit(False)).alias("has_rate")
    )


def fx_rate_check(rates: DataFrame) -> DataFrame:
    """Per currency code: rows, distinct factors, whether they conflict, any factor <= 0."""
    return rates.groupBy("codigo_moneda").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("factor_usd").alias("distinct_factors"),
        (F.count_distinct("factor_usd") > 1).alias("conflicting"),
        F.coalesce(F.max(F.col("factor_usd") <= F.lit(0.0)), F.lit(False)).alias("non_positive"),
    )


def staging_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two stagings of one day per id (null read as ``None``), ignoring ingestion time.

    Both sides are counted per (id, city, amount, currency, date) and joined on that full
    tuple (nulls equal), so the comparison of multisets never gathers a whole id in one
    task. ``changed`` is true when the row counts or the multisets differ.
    """
    cols = ("ciudad", "monto_original", "moneda_origen", "fecha_transaccion")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(stringify("id_transaccion").alias("id_transaccion"), *cols).agg(
            F.count(F.lit(1)).alias(name)
        )

    o = counted(old, "n_old").alias("o")
    n = counted(new, "n_new").alias("n")
    cond = [F.col("o.id_transaccion") == F.col("n.id_transaccion")] + [
        F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in cols
    ]
    joined = o.join(n, cond, "full").select(
        F.coalesce(F.col("o.id_transaccion"), F.col("n.id_transaccion")).alias("id_transaccion"),
        F.coalesce(F.col("n_old"), F.lit(0)).alias("n_old"),
        F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new"),
    )
    return joined.groupBy("id_transaccion").agg(
        F.sum("n_old").cast("bigint").alias("old_rows"),
        F.sum("n_new").cast("bigint").alias("new_rows"),
        F.max(F.col("n_old") != F.col("n_new")).alias("changed"),
    )


# Independent DuckDB formulation of the reports above, over the table ``psa_history`` (and
# ``tipo_cambio``), written independently of the DataFrame code to test it.

REJECTION_REASON_COUNTS_SQL = f"""
SELECT proc_date, motivo_rechazo, count(*) AS rejected_rows
FROM ({_V}) WHERE NOT valido GROUP BY proc_date, motivo_rechazo
"""

DAILY_RECONCILIATION_SQL = f"""
SELECT a.proc_date, a.staged, a.valid, a.rejected, coalesce(g.gold, 0) AS gold,
       a.valid - coalesce(g.gold, 0) AS dropped_duplicates
FROM (SELECT proc_date, count(*) AS staged, count(*) FILTER (WHERE valido) AS valid,
             count(*) FILTER (WHERE NOT valido) AS rejected
      FROM ({_V}) GROUP BY proc_date) a
LEFT JOIN (SELECT proc_date, count(DISTINCT id_transaccion) AS gold FROM ({_VALID}) GROUP BY proc_date) g
  ON a.proc_date = g.proc_date
"""

DUPLICATE_IDS_REPORT_SQL = f"""
SELECT proc_date, id_transaccion, count(*) AS valid_rows, count(DISTINCT _amount) AS distinct_amounts
FROM ({_VALID}) GROUP BY proc_date, id_transaccion HAVING count(*) >= 2
"""

STAGING_COUNTS_BY_DAY_SQL = """
SELECT proc_date, moneda_origen, count(*) AS rows, count(DISTINCT id_transaccion) AS distinct_ids,
       min(ingestado_at) AS first_ingested, max(ingestado_at) AS last_ingested
FROM psa_history GROUP BY proc_date, moneda_origen
"""

LATE_ARRIVALS_SQL = """
SELECT proc_date, moneda_origen, lag_days, count(*) AS late_rows
FROM (SELECT proc_date, moneda_origen,
             CAST(date_diff('day', TRY_CAST(substr(fecha_transaccion, 1, 10) AS DATE), CAST(proc_date AS DATE)) AS INTEGER) AS lag_days
      FROM psa_history
      WHERE regexp_full_match(substr(fecha_transaccion, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
WHERE lag_days >= 2
GROUP BY proc_date, moneda_origen, lag_days
"""

AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT moneda_origen, monto_original, count(*) AS rows,
       count(*) FILTER (WHERE ciudad IS NULL OR ciudad NOT IN ('Santiago', 'Lima', 'Buenos Aires')) AS also_bad_city
FROM ({_V}) WHERE NOT _numeric GROUP BY moneda_origen, monto_original
"""

CITY_SPELLING_REPORT_SQL = """
SELECT moneda_origen, ciudad, count(*) AS rejected_rows,
       coalesce(lower(regexp_replace(ciudad, '^\\s+|\\s+$', '', 'g')) IN ('santiago', 'lima', 'buenos aires'), false) AS fixable
FROM psa_history
WHERE ciudad IS NULL OR ciudad NOT IN ('Santiago', 'Lima', 'Buenos Aires')
GROUP BY moneda_origen, ciudad
"""

CROSS_CITY_ROWS_SQL = f"""
SELECT proc_date, moneda_origen, ciudad, count(*) AS valid_rows
FROM ({_V})
WHERE valido AND ciudad <> coalesce(CASE moneda_origen WHEN 'CLP' THEN 'Santiago' WHEN 'PEN' THEN 'Lima'
                                                     WHEN 'ARS' THEN 'Buenos Aires' END, '')
GROUP BY proc_date, moneda_origen, ciudad
"""

MISSING_RATE_CHECK_SQL = f"""
SELECT proc_date, moneda_origen, count(*) AS valid_rows,
       moneda_origen IN (SELECT codigo_moneda FROM tipo_cambio) AS has_rate
FROM ({_V}) WHERE valido GROUP BY proc_date, moneda_origen
"""

FX_RATE_CHECK_SQL = """
SELECT codigo_moneda, count(*) AS rows, count(DISTINCT factor_usd) AS distinct_factors,
       count(DISTINCT factor_usd) > 1 AS conflicting, coalesce(bool_or(factor_usd <= 0), false) AS non_positive
FROM tipo_cambio GROUP BY codigo_moneda
"""


def rejection_rate_by_feed_day(staged: DataFrame) -> DataFrame:
    """Per staged day and currency (i.e. feed): staged rows, rejected rows and the rejected
    share, the headline data-quality figure of each feed."""
    annotated = annotate_contract(staged)
    return (
        annotated.groupBy("proc_date", "moneda_origen")
        .agg(
            F.count(F.lit(1)).alias("staged"),
            F.count(F.when(~F.col("valido"), F.lit(1))).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("staged"))
    )


REJECTION_RATE_BY_FEED_DAY_SQL = f"""
SELECT proc_date, moneda_origen, count(*) AS staged, count(*) FILTER (WHERE NOT valido) AS rejected,
       count(*) FILTER (WHERE NOT valido) / count(*) AS rejected_share
FROM ({_V}) GROUP BY proc_date, moneda_origen
"""
