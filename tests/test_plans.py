"""Plan shape: no Cartesian products or nested-loop joins, no Python outside the archive scan,
and filters reach the Parquet scan."""

import re

import pytest

from quarterbook.plans import ledger_jobs as lj
from quarterbook.plans import warehouse_jobs as wj
from quarterbook.operators import ledger
from quarterbook.sources.tables import read_table

WAREHOUSE = ["period_bounds", "boundary_period_pairs", "operator_period_totals", "period_peer_average",
             "above_average_operators", "state_totals", "growth_all_operators", "state_category_totals",
             "warehouse_summary_rebuild", "integrity_check", "state_operator_count_approx",
             "next_quarter_forecast", "operator_quarter_totals", "growth_top5", "states_top5",
             "above_average_count", "global_stats", "top_operators", "dashboard_stats",
             "operator_search_page", "operator_count", "quarter_over_quarter_change",
             "category_share_by_state", "expense_concentration", "operator_growth_by_category"]
LEDGER = ["member_header_map", "leaf_accounts", "account_ancestry", "expense_filter", "amount_normalize",
          "period_from_path", "period_normalize", "registry_key_coercion", "tax_id_normalize", "tax_id_check",
          "duplicate_registry_ids"]

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", WAREHOUSE + LEDGER)
def test_no_banned_operators(spark, data_root, name):
    module = wj if name in WAREHOUSE else lj
    plan = plan_text(getattr(module, name)(spark, f"{data_root}/sf0.01"))
    for word in BANNED:
        assert word not in plan, f"{name} plans {word}"


def test_staging_plan_is_jvm_only(spark, data_root):
    base = f"{data_root}/sf0.01"
    staged = ledger.process_ledger_files(read_table(spark, base, "ledger_members"), read_table(spark, base, "ledger_lines"))
    plan = plan_text(staged)
    for word in BANNED:
        assert word not in plan
    assert "Window" not in plan, "file-scoped rules must not window over whole files"


def test_history_filter_is_pushed_to_the_scan(spark, data_root):
    base = f"{data_root}/sf0.01"
    df = wj.operator_expense_history(spark, base, wj.tax_id_of(spark, base, wj.FEATURED_REGISTRY_ID))
    assert "PushedFilters: [IsNotNull(registry_id), EqualTo(registry_id," in plan_text(df)


def test_column_pruning_reaches_the_scan(spark, data_root):
    plan = plan_text(wj.operator_period_totals(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<registry_id:bigint,period:date,amount:decimal(15,2)>" in plan


@pytest.mark.parametrize("name", ["amount_normalize", "staged_plan"])
def test_lines_are_not_shuffled_for_facts_about_their_file(spark, data_root, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "300k")
    try:
        plan = plan_text(getattr(lj, name)(spark, f"{data_root}/sf0.1"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [member_id" in plan and "shuffle_hash" not in plan
    assert not re.search(r"hashpartitioning\(member_id#\d+L?, \d+\)", plan)


@pytest.mark.parametrize("name", ["operator_period_totals", "state_totals", "growth_all_operators", "warehouse_summary_rebuild"])
def test_fact_lines_are_summed_up_before_any_shuffle(spark, data_root, name):
    above, scans = [], 0
    for line in plan_text(getattr(wj, name)(spark, f"{data_root}/sf0.01")).splitlines():
        depth = len(re.match(r"[\s:+*()0-9-]*", line)[0])
        above = [(d, node) for d, node in above if d < depth] + [(depth, line[depth:])]
        if "FileScan" in line and "wh_expenses" in line and "amount" in line:
            scans += 1
            shuffle = max((k for k, (_, node) in enumerate(above) if node.startswith("Exchange")), default=0)
            assert any("Aggregate" in node for _, node in above[shuffle:]), line
    assert scans
