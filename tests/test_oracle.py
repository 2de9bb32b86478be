"""Each query against independent DuckDB SQL over the same tables."""

import datetime as dt

import pytest

from oracle import spark_vs_sql
from quarterbook.operators import account_tree, archives, fact_analytics as fa, ledger, ledger_quality, lookup, registry, warehouse_load
from quarterbook.plans import archive_jobs as aj
from quarterbook.plans import incremental
from quarterbook.plans import ledger_jobs as lj
from quarterbook.plans import warehouse_jobs as wj

CASES = {
    "account_drilldown": (wj.account_drilldown, fa.ACCOUNT_DRILLDOWN_SQL),
    "period_bounds": (wj.period_bounds, fa.PERIOD_BOUNDS_SQL),
    "operator_period_totals": (wj.operator_period_totals, fa.OPERATOR_PERIOD_TOTALS_SQL),
    "period_peer_average": (wj.period_peer_average, fa.PERIOD_PEER_AVERAGE_SQL),
    "above_average_operators": (wj.above_average_operators, fa.ABOVE_AVERAGE_OPERATORS_SQL),
    "above_average_count": (wj.above_average_count, fa.ABOVE_AVERAGE_COUNT_SQL),
    "state_totals": (wj.state_totals, fa.STATE_TOTALS_SQL),
    "states_top5": (wj.states_top5, fa.STATES_TOP5_SQL),
    "state_category_totals": (wj.state_category_totals, fa.STATE_CATEGORY_TOTALS_SQL),
    "warehouse_summary_rebuild": (wj.warehouse_summary_rebuild, fa.WAREHOUSE_SUMMARY_REBUILD_SQL),
    "integrity_check": (wj.integrity_check, fa.INTEGRITY_CHECK_SQL),
    "operator_quarter_totals": (wj.operator_quarter_totals, fa.OPERATOR_QUARTER_TOTALS_SQL),
    "next_quarter_forecast": (wj.next_quarter_forecast, fa.NEXT_QUARTER_FORECAST_SQL),
    "global_stats": (wj.global_stats, fa.GLOBAL_STATS_SQL),
    "dashboard_stats": (wj.dashboard_stats, fa.DASHBOARD_STATS_SQL),
    "quarter_over_quarter_change": (wj.quarter_over_quarter_change, fa.QUARTER_OVER_QUARTER_CHANGE_SQL),
    "category_share_by_state": (wj.category_share_by_state, fa.CATEGORY_SHARE_BY_STATE_SQL),
    "expense_concentration": (wj.expense_concentration, fa.EXPENSE_CONCENTRATION_SQL),
    "validation_issue_trend": (lj.validation_issue_trend, registry.VALIDATION_ISSUE_TREND_SQL),
    "top_operators": (wj.top_operators, fa.TOP_OPERATORS_SQL),
    "member_header_map": (lj.member_header_map, ledger.MEMBER_HEADER_MAP_SQL),
    "leaf_accounts": (lj.leaf_accounts, ledger.LEAF_ACCOUNTS_SQL),
    "account_ancestry": (lj.account_ancestry, ledger.ACCOUNT_ANCESTRY_SQL),
    "subtotal_check": (lj.subtotal_check, account_tree.SUBTOTAL_CHECK_SQL),
    "account_dimension": (lj.account_dimension, account_tree.ACCOUNT_DIMENSION_SQL),
    "ledger_quarantine": (lj.ledger_quarantine, ledger_quality.LEDGER_QUARANTINE_SQL),
    "missing_statements": (lj.missing_statements, ledger_quality.MISSING_STATEMENTS_SQL),
    "bulk_operator_history": (wj.bulk_operator_history, lookup.BULK_OPERATOR_HISTORY_SQL),
    "expense_filter": (lj.expense_filter, ledger.EXPENSE_FILTER_SQL),
    "amount_normalize": (lj.amount_normalize, ledger.AMOUNT_NORMALIZE_SQL),
    "period_from_path": (lj.period_from_path, ledger.PERIOD_FROM_PATH_SQL),
    "period_normalize": (lj.period_normalize, ledger.PERIOD_NORMALIZE_SQL),
    "registry_key_coercion": (lj.registry_key_coercion, registry.REGISTRY_KEY_COERCION_SQL),
    "tax_id_normalize": (lj.tax_id_normalize, registry.TAX_ID_NORMALIZE_SQL),
    "tax_id_check": (lj.tax_id_check, registry.TAX_ID_CHECK_SQL),
    "duplicate_registry_ids": (lj.duplicate_registry_ids, registry.DUPLICATE_REGISTRY_IDS_SQL),
    "process_ledger_files": (lj.process_ledger_files, ledger.STAGED_SQL),
    "consolidate_statements": (lj.consolidate_statements, ledger.CONSOLIDATED_SQL),
    "enrich_with_registry": (lj.enrich_with_registry, registry.ENRICHED_SQL),
    "validate_enriched_lines": (lj.validate_enriched_lines, registry.VALIDATED_SQL),
    "validation_status_counts": (lj.validation_status_counts, registry.VALIDATION_STATUS_COUNTS_SQL),
    "restatement_conflicts": (lj.restatement_conflicts, ledger.RESTATEMENT_CONFLICTS_SQL),
    "unmatched_ledger_operators": (lj.unmatched_ledger_operators, registry.UNMATCHED_LEDGER_OPERATORS_SQL),
    "aggregate_expense_summary": (lj.aggregate_expense_summary, warehouse_load.SUMMARY_SQL),
    "load_operator_dimension": (lj.load_operator_dimension, warehouse_load.OPERATORS_SQL),
    "load_expense_facts": (lj.load_expense_facts, warehouse_load.EXPENSES_SQL),
    "new_archives": (aj.new_archives, archives.NEW_ARCHIVES_SQL),
    "latest_quarters": (aj.latest_quarters, archives.latest_quarters_sql(dt.date(2021, 10, 1), 3)),
    "incremental_quarter_refresh": (incremental.incremental_quarter_refresh, incremental.NEW_ARCHIVE_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    base = f"{data_root}/{folder}"
    spark_vs_sql(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_search_page_and_count(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    for search in ["saúde", "SA_DE", "", None, "s%a"]:
        spark_vs_sql(wj.operator_search_page(spark, base, search=search, page=1, limit=10), base,
                     lookup.operator_search_page_sql(search, 1, 10))
        spark_vs_sql(wj.operator_count(spark, base, search=search, limit=10), base,
                     lookup.operator_count_sql(search, 10))


def test_history_and_lookup_by_tax_id(spark, data_root):
    base = f"{data_root}/sf0.01"
    tax_id = wj.tax_id_of(spark, base, wj.FEATURED_REGISTRY_ID)
    rows = spark_vs_sql(wj.operator_expense_history(spark, base, tax_id), base,
                        lookup.operator_expense_history_sql(tax_id))
    assert rows
    spark_vs_sql(wj.operator_by_tax_id(spark, base, tax_id), base, lookup.operator_by_tax_id_sql(tax_id))
    assert wj.operator_by_tax_id(spark, base, "0" + tax_id).count() == 0


def test_latest_quarters_other_dates(spark, data_root):
    base = f"{data_root}/sf0.01"
    for as_of, n in [(dt.date(2025, 2, 10), 3), (dt.date(2021, 8, 15), 5), (dt.date(2019, 1, 1), 3)]:
        spark_vs_sql(aj.latest_quarters(spark, base, as_of, n), base, archives.latest_quarters_sql(as_of, n))
