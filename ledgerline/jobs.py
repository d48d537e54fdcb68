"""Runnable jobs and reports over a folder of tables.

Every function here takes ``(spark, tables_dir)`` plus optional parameters and returns a
DataFrame. ``tables_dir`` holds one Parquet table per name: the raw feed tables
(``santiago_csv``, ``buenos_aires_jsonl``, ``lima_parquet``), the rate table
(``tipo_cambio``) and the staging history (``psa_history``). Jobs that write layers
write them under a fresh folder inside the session's shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.clock import processing_date
from ledgerline.operators import profile as prof
from ledgerline.operators.contract import VALIDATED_STAGING_SQL as _V
from ledgerline.operators.contract import validate_contract as _validate
from ledgerline.operators.curate import GOLD_OF_ALL_DAYS_SQL as _GOLD
from ledgerline.operators.curate import VALID_ROWS_SQL as _VALID
from ledgerline.operators.curate import curate, dead_letters
from ledgerline.plans import curation, day_summaries, feed_reports, gold_history, gold_reports, revenue_reports, sale_checks, staging_reports
from ledgerline.plans.curation import curate_day
from ledgerline.plans.daily import backfill_daily_loads as _backfill
from ledgerline.plans.daily import daily_load as _daily_load
from ledgerline.plans.ingest import ingest_to_staging as _ingest
from ledgerline.plans.ingest import stage_feeds
from ledgerline.plans.tables import (
    BUENOS_AIRES_TABLE,
    CORRECTIONS_TABLE,
    DAILY_RATES_TABLE,
    LIMA_TABLE,
    RATES_TABLE,
    SANTIAGO_TABLE,
    STAGING_HISTORY_TABLE,
    FeedTables,
    read_table,
)
from ledgerline.schemas import ERRORS_DIR, GOLD_COLUMNS, QUARANTINE_DIR, SANTIAGO_FIELDS, STAGING_DIR, STAGING_COLUMNS
from ledgerline.session import new_run_dir
from ledgerline.sources.feeds import require_well_formed
from ledgerline.sources.layers import read_layer, read_partition, read_staging_day, replace_days, replace_partition
from ledgerline.sources.rates import scan_fx_rates as _scan_fx_rates

# Sample days of the bundled history: a staged day whose landing files changed later, a
# regular landing day, and the landing day that holds structurally broken lines.
STAGED_DAY = "2026-06-03"
LANDING_DAY = "2026-06-10"
BROKEN_DAY = "2026-06-07"


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGING_HISTORY_TABLE)


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATES_TABLE)


def import_staging_history(staged: DataFrame, root: str) -> None:
    """Seed a staging layer under ``root`` from a table of staged rows with ``proc_date``."""
    replace_days(staged.select(*STAGING_COLUMNS, "proc_date"), root, STAGING_DIR)


def _history_layer(spark: SparkSession, tables_dir: str, label: str, day: str | None = None) -> str:
    root = new_run_dir(spark, label)
    staged = _staged(spark, tables_dir)
    if day is not None:
        staged = staged.filter(F.col("proc_date") == F.lit(day))
    import_staging_history(staged, root)
    return root


# Staging layer ---------------------------------------------------------------------------


def validate_contract(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Every staged row of ``day`` with the contract's verdict and reasons."""
    staged = _staged(spark, tables_dir).filter(F.col("proc_date") == F.lit(processing_date(day)))
    return _validate(staged.select(*STAGING_COLUMNS, "proc_date"))


def scan_staging_day(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Stage the history into a layer, then read back exactly one day's partition."""
    root = _history_layer(spark, tables_dir, "staging-day", day)
    return read_staging_day(spark, root, processing_date(day))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.rejection_reason_counts(_staged(spark, tables_dir))


def rejection_rate_by_feed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.rejection_rate_by_feed_day(_staged(spark, tables_dir))


def daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.daily_reconciliation(_staged(spark, tables_dir))


def duplicate_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.duplicate_ids_report(_staged(spark, tables_dir))


def dropped_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.dropped_duplicates(_staged(spark, tables_dir))


def staging_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.staging_counts_by_day(_staged(spark, tables_dir))


def distinct_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.distinct_ids_approx(_staged(spark, tables_dir))


def heavy_hitter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.heavy_hitter_ids(_staged(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.late_arrivals(_staged(spark, tables_dir))


def amount_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.amount_parse_failures(_staged(spark, tables_dir))


def amount_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.amount_text_parse(_staged(spark, tables_dir))


def city_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.city_spelling_report(_staged(spark, tables_dir))


def city_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.city_spelling_suggestions(_staged(spark, tables_dir))


def cross_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.cross_city_rows(_staged(spark, tables_dir))


def missing_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.missing_rate_check(_staged(spark, tables_dir), _rates(spark, tables_dir))


def fx_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_reports.fx_rate_check(_rates(spark, tables_dir))


def scan_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_fx_rates(_rates(spark, tables_dir))


# Curation ----------------------------------------------------------------------------------


def curate_to_gold(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Daily curation of ``day``: writes gold and dead letters, returns the day's gold."""
    root = _history_layer(spark, tables_dir, "curate", day)
    return curate_day(spark, root, day, _rates(spark, tables_dir))


def curate_without_dedup(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Curation of ``day`` that keeps repeated ids (one gold row per valid staged row)."""
    root = _history_layer(spark, tables_dir, "curate-all-rows", day)
    return curate_day(spark, root, day, _rates(spark, tables_dir), dedup=False)


def curate_rejecting_non_finite(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Curation of ``day`` with NaN and infinite amounts rejected as dead letters."""
    root = _history_layer(spark, tables_dir, "curate-finite", day)
    return curate_day(spark, root, day, _rates(spark, tables_dir), reject_non_finite=True)


def dead_letter_queue(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """The rejected rows of ``day`` as written to ``errors/proc_date=day`` (JSON Lines)."""
    day = processing_date(day)
    root = new_run_dir(spark, "dead-letters")
    staged = _staged(spark, tables_dir).filter(F.col("proc_date") == F.lit(day)).select(*STAGING_COLUMNS)
    replace_partition(dead_letters(staged), root, ERRORS_DIR, day)
    return read_partition(spark, root, ERRORS_DIR, day)


def curate_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurate every day of the staging history at once, writing gold and dead letters for
    every day; returns every day's gold with ``proc_date``."""
    root = new_run_dir(spark, "recurate")
    return curation.curate_all_days(spark, root, _rates(spark, tables_dir), staged=_staged(spark, tables_dir))


def curate_at_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurate every staged day with each sale at the exchange rate of its own day."""
    root = new_run_dir(spark, "recurate-daily-rates")
    return curation.curate_at_daily_rates(spark, root, read_table(spark, tables_dir, DAILY_RATES_TABLE), _staged(spark, tables_dir))


def curate_with_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurate every staged day with the branches' corrections applied."""
    root = new_run_dir(spark, "recurate-corrected")
    corrections = read_table(spark, tables_dir, CORRECTIONS_TABLE)
    return curation.curate_with_corrections(spark, root, _rates(spark, tables_dir), corrections, _staged(spark, tables_dir))


def gold_with_lasting_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurate every staged day so that each sale without an id keeps a gold row of its own."""
    root = new_run_dir(spark, "recurate-lasting-ids")
    gold = curation.curate_with_lasting_ids(spark, root, _rates(spark, tables_dir), _staged(spark, tables_dir))
    return gold.select("id_venta", *GOLD_COLUMNS, "proc_date")


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.gold_of_all_days(_staged(spark, tables_dir), _rates(spark, tables_dir))


def usd_sales_by_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.usd_sales_by_city_day(_gold(spark, tables_dir))


def usd_daily_totals_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.usd_daily_totals_by_feed(_staged(spark, tables_dir), _rates(spark, tables_dir))


def usd_lost_without_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.usd_lost_without_id(_staged(spark, tables_dir), _rates(spark, tables_dir))


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.dead_letter_replay(_staged(spark, tables_dir), read_table(spark, tables_dir, CORRECTIONS_TABLE))


def usd_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.usd_by_currency_day(_staged(spark, tables_dir), _rates(spark, tables_dir))


def restated_revenue_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each staged day changed the sales and the revenue of earlier purchase dates."""
    return revenue_reports.restated_revenue_by_date(_gold(spark, tables_dir))


def out_of_scale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_checks.out_of_scale_amounts(_staged(spark, tables_dir), _rates(spark, tables_dir))


def same_sale_other_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_checks.same_sale_other_id(gold_latest_by_id(spark, tables_dir))


def trace_sale(spark: SparkSession, tables_dir: str, ident: str | None = None) -> DataFrame:
    """What became of every staged row, or only of those of the sale ``ident``."""
    return sale_checks.trace_sale(_staged(spark, tables_dir), _rates(spark, tables_dir), ident)


def id_overlap_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that pairs of staged days share, from id sketches stored per day and currency."""
    path = f"{new_run_dir(spark, 'id-sketches')}/ids"
    day_summaries.store_id_sketches(_staged(spark, tables_dir), path)
    return day_summaries.id_overlap(spark, path)


def usd_quantiles_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile per city for every period, from sketches stored per day and city."""
    path = f"{new_run_dir(spark, 'usd-sketches')}/usd"
    days = _staged(spark, tables_dir).select("proc_date").distinct()
    day_summaries.store_usd_sketches(days, _gold(spark, tables_dir), path)
    return day_summaries.usd_quantiles(spark, path)


def top_sales_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.top_sales_usd(_gold(spark, tables_dir))


def usd_percentiles_by_city_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.usd_percentiles_by_city_approx(_gold(spark, tables_dir))


def cross_day_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.cross_day_duplicates(_gold(spark, tables_dir))


def non_finite_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_reports.non_finite_gold_rows(_gold(spark, tables_dir))


def gold_latest_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table keyed by id, later days winning, from the history of all days' gold."""
    return gold_history.current_sales(gold_history.merge_days(spark, new_run_dir(spark, "current-gold"), _gold(spark, tables_dir)))


def gold_history_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sale: a history stored up to the last day but one, into which the last
    day is then merged."""
    root = new_run_dir(spark, "gold-history")
    last = F.lit(_staged(spark, tables_dir).agg(F.max("proc_date")).first()[0])
    for days in (F.col("proc_date") < last, F.col("proc_date") == last):
        gold = gold_reports.gold_of_all_days(_staged(spark, tables_dir).where(days), _rates(spark, tables_dir))
        history = gold_history.merge_days(spark, root, gold)
    return history.drop("seen_on")


# Feeds, staging and daily runs ---------------------------------------------------------------


def _feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    return FeedTables.from_folder(spark, tables_dir)


def scan_santiago_csv(spark: SparkSession, tables_dir: str, day: str = LANDING_DAY) -> DataFrame:
    """One landing day's Santiago lines, strictly parsed (a short line fails the read)."""
    parsed = _feeds(spark, tables_dir).for_day(processing_date(day)).santiago
    return require_well_formed(parsed, "santiago").select("file_name", "line_no", *SANTIAGO_FIELDS)


def scan_buenos_aires_jsonl(spark: SparkSession, tables_dir: str, day: str = LANDING_DAY) -> DataFrame:
    """One landing day's Buenos Aires lines, strictly parsed (bad JSON or a missing key fails)."""
    parsed = _feeds(spark, tables_dir).for_day(processing_date(day)).buenos_aires
    return require_well_formed(parsed, "buenos_aires").select("file_name", "line_no", "tx_id", "sucursal", "total", "timestamp")


def scan_lima_parquet(spark: SparkSession, tables_dir: str, day: str = LANDING_DAY) -> DataFrame:
    """One landing day's Lima rows exactly as stored."""
    lima = _feeds(spark, tables_dir).for_day(processing_date(day)).lima
    return lima.select("file_name", "transaction_id", "city", "local_value", "sales_date")


def scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three feeds with column types inferred from the data itself."""
    tables = (SANTIAGO_TABLE, BUENOS_AIRES_TABLE, LIMA_TABLE)
    return feed_reports.infer_feeds(*(read_table(spark, tables_dir, name) for name in tables))


def preview_feed(spark: SparkSession, tables_dir: str, n: int = feed_reports.PREVIEW_ROWS) -> DataFrame:
    return feed_reports.preview_santiago(read_table(spark, tables_dir, SANTIAGO_TABLE), n, exclude_days=(BROKEN_DAY,))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return feed_reports.landing_file_inventory(f.santiago, f.buenos_aires, f.lima)


def json_total_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.json_total_kinds(read_table(spark, tables_dir, BUENOS_AIRES_TABLE))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken lines of every landing day, written to the quarantine layer and read back."""
    f = _feeds(spark, tables_dir)
    root = new_run_dir(spark, "quarantine")
    replace_days(feed_reports.malformed_lines(f.santiago, f.buenos_aires), root, QUARANTINE_DIR)
    return read_layer(spark, root, QUARANTINE_DIR).select("feed", "proc_date", "file_name", "line_no", "line", "problem")


def ingest_to_staging(spark: SparkSession, tables_dir: str, day: str = LANDING_DAY) -> DataFrame:
    """Stage one landing day into a new staging layer; returns the staged partition."""
    day = processing_date(day)
    root = new_run_dir(spark, "ingest")
    _ingest(_feeds(spark, tables_dir).for_day(day), root, day)
    return read_staging_day(spark, root, day).withColumn("proc_date", F.lit(day))


def replace_day_partition(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Restage ``day`` into a layer seeded from the history; returns the whole layer."""
    day = processing_date(day)
    root = _history_layer(spark, tables_dir, "restage")
    _ingest(_feeds(spark, tables_dir).for_day(day), root, day)
    return read_layer(spark, root, STAGING_DIR)


def rerun_diff_staging(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Per id: old staged rows of ``day`` against a fresh staging of the same landing day."""
    day = processing_date(day)
    old = _staged(spark, tables_dir).filter(F.col("proc_date") == F.lit(day))
    new = stage_feeds(_feeds(spark, tables_dir).for_day(day))
    return staging_reports.staging_diff(old, new)


def gold_rerun_changes(spark: SparkSession, tables_dir: str, day: str = STAGED_DAY) -> DataFrame:
    """Before restaging a stale day: per id, how its gold would change if the day were
    restaged from the current landing files and curated again."""
    day = processing_date(day)
    rates = _rates(spark, tables_dir)
    old = curate(_staged(spark, tables_dir).filter(F.col("proc_date") == F.lit(day)), rates)
    new = curate(stage_feeds(_feeds(spark, tables_dir).for_day(day)), rates)
    return gold_reports.gold_changes(old, new)


def daily_load(spark: SparkSession, tables_dir: str, day: str = LANDING_DAY) -> DataFrame:
    """The scheduled run for ``day``: stage, then curate the staged rows; returns gold."""
    root = new_run_dir(spark, "daily")
    return _daily_load(spark, _feeds(spark, tables_dir), _rates(spark, tables_dir), root, day)


def daily_load_lenient(spark: SparkSession, tables_dir: str, day: str = BROKEN_DAY) -> DataFrame:
    """The daily run with broken lines quarantined instead of failing the day."""
    root = new_run_dir(spark, "daily-lenient")
    return _daily_load(spark, _feeds(spark, tables_dir), _rates(spark, tables_dir), root, day, lenient=True)


def backfill_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run for every landing day in order; returns all successful days' gold."""
    root = new_run_dir(spark, "backfill")
    return _backfill(spark, _feeds(spark, tables_dir), _rates(spark, tables_dir), root)


# Profiles ------------------------------------------------------------------------------------


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    lima = read_table(spark, tables_dir, LIMA_TABLE)
    return prof.profile_columns(lima, ["transaction_id", "city", "local_value", "sales_date"])


def profile_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir)
    return feed_reports.profile_all_feeds(feeds.santiago, feeds.buenos_aires, feeds.lima)


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_numeric(read_table(spark, tables_dir, LIMA_TABLE), "local_value", by=("proc_date",))


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.profile_numeric_approx(read_table(spark, tables_dir, LIMA_TABLE), "local_value")


def profile_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_reports.profile_sale_timestamps(read_table(spark, tables_dir, BUENOS_AIRES_TABLE))


# Streams -------------------------------------------------------------------------------------


def _stream_path(tables_dir: str, name: str) -> str:
    """Path a file stream can watch for a table: a one-character glob matches the table
    whether it is stored as one Parquet file or as a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _run_to_end(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landing file as it arrives (broken lines quarantined); returns the layer."""
    from ledgerline.streaming.staging import read_feed_streams, start_staging_stream

    root = new_run_dir(spark, "stream-staging")
    streams = read_feed_streams(
        spark,
        _stream_path(tables_dir, SANTIAGO_TABLE),
        _stream_path(tables_dir, BUENOS_AIRES_TABLE),
        _stream_path(tables_dir, LIMA_TABLE),
    )
    _run_to_end(start_staging_stream(*streams, root=root, checkpoint_root=f"{root}/_checkpoints"))
    return read_layer(spark, root, STAGING_DIR)


def stream_curate_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate staged rows as they stream in; returns gold once every row has arrived."""
    from ledgerline.streaming.curation import current_gold, read_staged_stream, start_curation_stream

    root = new_run_dir(spark, "stream-gold")
    staged = read_staged_stream(spark, _stream_path(tables_dir, STAGING_HISTORY_TABLE))
    _run_to_end(start_curation_stream(staged, _rates(spark, tables_dir), root, f"{root}/_checkpoints"))
    return current_gold(spark, root)


def stream_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running dead-letter counts per day and reason; returns them once all rows arrived."""
    from ledgerline.streaming.curation import current_rejection_counts, read_staged_stream, start_rejection_count_stream

    root = new_run_dir(spark, "stream-rejections")
    staged = read_staged_stream(spark, _stream_path(tables_dir, STAGING_HISTORY_TABLE))
    _run_to_end([start_rejection_count_stream(staged, root, f"{root}/_checkpoints")])
    return current_rejection_counts(spark, root)


class BackfillStopped(RuntimeError):
    """Raised by the restart drill to stop a backfill part-way."""


def resume_backfill_after_stop(spark: SparkSession, tables_dir: str, stop_at: int = 4) -> DataFrame:
    """Restart drill: stop a backfill inside its ``stop_at``-th day, then start it again.

    The stop comes after that day's staging partition was written and before it was
    curated, leaving a half-done day. The restarted backfill skips the days recorded as
    finished and redoes the interrupted one from a clean partition; the returned gold
    must equal an uninterrupted backfill.
    """
    root = new_run_dir(spark, "backfill-drill")
    feeds = _feeds(spark, tables_dir)
    rates = _rates(spark, tables_dir)
    started: list[str] = []

    def stop_inside_day(day: str) -> None:
        started.append(day)
        if len(started) == stop_at:
            _ingest(feeds.for_day(day), root, day, lenient=True)
            raise BackfillStopped(f"stopped while running {day}")

    try:
        _backfill(spark, feeds, rates, root, on_day_start=stop_inside_day)
    except BackfillStopped:
        pass
    return _backfill(spark, feeds, rates, root)


# Independent DuckDB formulation of the day-level jobs above at their default days, over the
# tables registered under their names; used to test the jobs.

VALIDATE_CONTRACT_SQL = f"""
SELECT id_transaccion, ciudad, monto_original, moneda_origen, fecha_transaccion, ingestado_at, proc_date,
       valido, motivo_rechazo
FROM ({_V}) WHERE proc_date = '{STAGED_DAY}'
"""

CURATE_TO_GOLD_SQL = f"""
SELECT id_transaccion, ciudad, monto_usd, fecha_compras FROM ({_GOLD}) WHERE proc_date = '{STAGED_DAY}'
"""

CURATE_WITHOUT_DEDUP_SQL = f"""
SELECT v.id_transaccion, v.ciudad, CAST(printf('%.3f', v._amount * r.factor_usd) AS DOUBLE) AS monto_usd,
       v.fecha_transaccion AS fecha_compras
FROM ({_VALID}) v
JOIN (SELECT codigo_moneda, min(factor_usd) AS factor_usd FROM tipo_cambio GROUP BY 1) r
  ON v.moneda_origen = r.codigo_moneda
WHERE v.proc_date = '{STAGED_DAY}'
"""

CURATE_ALL_DAYS_SQL = _GOLD

SCAN_FX_RATES_SQL = """
SELECT codigo_moneda, min(factor_usd) AS factor_usd FROM tipo_cambio GROUP BY codigo_moneda
"""

SCAN_LIMA_PARQUET_SQL = f"""
SELECT file_name, transaction_id, city, local_value, sales_date FROM lima_parquet WHERE proc_date = '{LANDING_DAY}'
"""
