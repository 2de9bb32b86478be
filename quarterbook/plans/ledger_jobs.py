"""Jobs of the ledger flow over a folder of source tables: stage, consolidate, enrich, load.

A job whose output is a table writes that table under the session's shared work folder and
returns it read back. Upstream stages run inside the same plan (their shuffle files already
allow stage-level recovery) rather than being stored again; only the enriched lines, the
common input of validation, summary, dimension and facts, are stored for reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import account_tree, fact_analytics, ledger, ledger_quality, registry, warehouse_load
from ..session import new_run_dir
from ..sources.files import TableCheckError, publish_tables, require, stored, write_csv, write_parquet
from ..sources.tables import read_table


def _members(spark, base_dir):
    return read_table(spark, base_dir, "ledger_members")


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "ledger_lines")


def _registry(spark, base_dir):
    return read_table(spark, base_dir, "operator_registry")


def member_header_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.member_header_map(_members(spark, base_dir))


def period_from_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.member_path_periods(_members(spark, base_dir))


def leaf_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.leaf_accounts(_lines(spark, base_dir))


def account_ancestry(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.account_ancestry(_lines(spark, base_dir))


def subtotal_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_tree.subtotal_check(_lines(spark, base_dir))


def account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the chart of accounts: a label and a parent for every account code."""
    return write_parquet(account_tree.account_dimension(_lines(spark, base_dir)), f"{new_run_dir(spark, 'account_dimension')}/accounts")


def expense_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.expense_filter(_lines(spark, base_dir))


def amount_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.amount_normalize(_lines(spark, base_dir))


def period_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.period_normalize(_lines(spark, base_dir))


def registry_key_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.registry_key_coercion(_registry(spark, base_dir), _lines(spark, base_dir))


def tax_id_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.tax_id_normalize(_registry(spark, base_dir))


def tax_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.tax_id_check(_registry(spark, base_dir))


def duplicate_registry_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.duplicate_registry_ids(_registry(spark, base_dir))


def staged_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lazy staged lines of every usable ledger file (member and line kept until deduplication)."""
    return ledger.process_ledger_files(_members(spark, base_dir), _lines(spark, base_dir))


def staged_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged lines written and read back, for operators that go over them more than once."""
    return stored(staged_plan(spark, base_dir), "staged-lines")


def consolidated_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.consolidate_statements(staged_plan(spark, base_dir))


def enriched_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.enrich_with_registry(consolidated_plan(spark, base_dir), _registry(spark, base_dir))


def staged_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Stage every usable ledger file and write the staged table."""
    return write_parquet(staged_plan(spark, base_dir), f"{out_dir}/staged")


def consolidated_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the consolidated table; staging runs inside the same plan, not as its own table."""
    return write_parquet(consolidated_plan(spark, base_dir), f"{out_dir}/consolidated")


def enriched_lines(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the enriched table, the common input of validation, summary, dimension and facts."""
    return write_parquet(enriched_plan(spark, base_dir), f"{out_dir}/enriched")


def process_ledger_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged_lines(spark, base_dir, new_run_dir(spark, "process_ledger_files"))


def consolidate_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidated_lines(spark, base_dir, new_run_dir(spark, "consolidate_statements"))


def enrich_with_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched_lines(spark, base_dir, new_run_dir(spark, "enrich_with_registry"))


def validate_enriched_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "validate_enriched_lines")
    validated = registry.validate_enriched_lines(enriched_plan(spark, base_dir))
    return write_parquet(validated, f"{out}/validated")


def validation_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.validation_status_counts(registry.validate_enriched_lines(enriched_plan(spark, base_dir)))


def validation_issue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.validation_issue_trend(registry.validate_enriched_lines(enriched_plan(spark, base_dir)))


def restatement_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.restatement_conflicts(staged_once(spark, base_dir))


def restated_amount_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.restated_amount_delta(staged_once(spark, base_dir), _members(spark, base_dir))


def corrected_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the consolidated lines with late corrections applied."""
    return write_parquet(ledger.corrected_ledger(staged_once(spark, base_dir), _members(spark, base_dir)),
                         f"{new_run_dir(spark, 'corrected_ledger')}/corrected")


def ledger_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines that staging would lose or distort, with their raw fields; return their keys and issues."""
    listed = ledger_quality.ledger_quarantine(_lines(spark, base_dir), _members(spark, base_dir))
    return write_parquet(listed, f"{new_run_dir(spark, 'ledger_quarantine')}/quarantine").select("member_id", "line_no", "issues")


def missing_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger_quality.missing_statements(_lines(spark, base_dir), _members(spark, base_dir), staged_plan(spark, base_dir))


def expense_revenue_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    members = _members(spark, base_dir)
    leaves = stored(ledger.process_ledger_files(members, _lines(spark, base_dir), keywords=None), "leaf-lines")
    return ledger_quality.expense_revenue_ratio(leaves, members)


def unmatched_ledger_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.unmatched_ledger_operators(consolidated_plan(spark, base_dir), _registry(spark, base_dir))


def summary_table(enriched: DataFrame) -> DataFrame:
    return warehouse_load.ranked_summary(warehouse_load.expense_summary(enriched))


def export_summary(summary: DataFrame, out_dir: str) -> None:
    """Deliver the ranked summary as CSV and as gzip-compressed CSV."""
    ordered = summary.orderBy("rank")
    write_csv(ordered, f"{out_dir}/export/summary_csv")
    write_csv(ordered, f"{out_dir}/export/summary_csv_gz", compression="gzip")


def dimension_table(enriched: DataFrame) -> DataFrame:
    """The operator dimension, after its checks."""
    dimension = warehouse_load.operator_dimension(enriched)
    require(warehouse_load.check_operator_dimension(dimension), "operator dimension")
    return dimension


def fact_table(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """The expense facts, after their checks; nothing is written before those pass.

    The sort is local to each task (no shuffle) and lets lookups by registry_id skip Parquet row
    groups through their min/max statistics.
    """
    facts = warehouse_load.expense_facts(enriched, dimension)
    require(warehouse_load.check_expense_facts(facts), "expense facts")
    return facts.select(*warehouse_load.EXPENSE_COLUMNS).sortWithinPartitions("year", "registry_id")


def load_warehouse(enriched: DataFrame, out_dir: str, **more: DataFrame) -> dict[str, DataFrame]:
    """Check, write and then switch to the dimension and the facts, with ``more`` tables beside them."""
    dimension = dimension_table(enriched)
    tables = {"operators": dimension, "expenses": fact_table(enriched, dimension), **more}
    return publish_tables(f"{out_dir}/warehouse", tables, {"expenses": ["year"]}, check_keys)


def check_keys(tables: dict[str, DataFrame]) -> None:
    if not fact_analytics.integrity_check(tables["operators"], tables["expenses"]).isEmpty():
        raise TableCheckError("warehouse keys do not hold")


def aggregate_expense_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "aggregate_expense_summary")
    summary = write_parquet(summary_table(enriched_lines(spark, base_dir, out)), f"{out}/summary")
    export_summary(summary, out)
    return summary


def load_operator_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "load_operator_dimension")
    dimension = dimension_table(enriched_lines(spark, base_dir, out))
    return publish_tables(f"{out}/warehouse", {"operators": dimension})["operators"]


def load_expense_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "load_expense_facts")
    return load_warehouse(enriched_lines(spark, base_dir, out), out)["expenses"]


def operator_refresh_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a full refresh would change in the stored operator dimension."""
    return warehouse_load.dimension_changes(
        read_table(spark, base_dir, "wh_operators"), warehouse_load.operator_dimension(enriched_plan(spark, base_dir)),
        read_table(spark, base_dir, "wh_expenses"))
