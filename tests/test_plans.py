"""Plan shape: no Python in the hot path, no shuffle in staging, one shuffle of sales rows
in curation with a broadcast rate lookup, filters and column pruning at the scans."""

from __future__ import annotations

from ledgerline.operators.curate import curate
from ledgerline.plans.ingest import stage_feeds
from ledgerline.plans.tables import FeedTables, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_staging_plan_has_no_shuffle_and_no_python(spark, sf001):
    staged = stage_feeds(FeedTables.from_folder(spark, sf001).for_day("2026-06-10"))
    plan = _plan(staged)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(proc_date,2026-06-10)" in plan


def test_curation_plan_shuffles_sales_once_and_broadcasts_rates(spark, sf001):
    gold = curate(read_table(spark, sf001, "psa_history"), read_table(spark, sf001, "tipo_cambio"), by=("proc_date",))
    plan = _plan(gold)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    sales_side = plan.split("BroadcastExchange")[0]
    assert sales_side.count("Exchange hashpartitioning") == 1
    read_schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    staged_scan = [r for r in read_schemas if "monto_original" in r]
    assert staged_scan and all("ingestado_at" not in r for r in staged_scan)


REPORTS = [
    "validate_contract", "rejection_reason_counts", "rejection_rate_by_feed_day", "daily_reconciliation",
    "duplicate_ids_report", "dropped_duplicates", "staging_counts_by_day", "distinct_ids_approx",
    "heavy_hitter_ids", "late_arrivals", "amount_parse_failures", "amount_text_parse", "city_spelling_report",
    "city_spelling_suggestions", "cross_city_rows", "missing_rate_check", "fx_rate_check", "scan_fx_rates",
    "usd_sales_by_city_day", "usd_by_currency_day", "top_sales_usd", "usd_percentiles_by_city_approx",
    "cross_day_duplicates", "non_finite_gold_rows", "landing_file_inventory", "json_total_kinds",
    "profile_columns", "profile_numeric", "profile_numeric_approx", "profile_temporal", "preview_feed",
    "scan_santiago_csv", "scan_buenos_aires_jsonl", "scan_lima_parquet", "rerun_diff_staging", "gold_rerun_changes",
]


def test_reports_stay_on_the_jvm(spark, sf001):
    from ledgerline import jobs

    for name in REPORTS:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
