"""Jobs over the loaded warehouse tables (wh_operators, wh_expenses, wh_summary) of a folder.

Each job takes the session and the folder holding the tables and returns a lazy DataFrame.
Parameterised reports carry their standard parameters as keyword defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import integer_text
from ..operators import fact_analytics as fa
from ..operators import lookup
from ..sources.tables import read_table

# Standard parameters of the operator search report: health-plan names usually say "saúde".
DEFAULT_SEARCH = "saúde"
DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10
# Default subject of the single-operator reports: the largest filer of statement lines.
FEATURED_REGISTRY_ID = 305823


def _expenses(spark, base_dir):
    return read_table(spark, base_dir, "wh_expenses")


def _operators(spark, base_dir):
    return read_table(spark, base_dir, "wh_operators")


def _summary(spark, base_dir):
    return read_table(spark, base_dir, "wh_summary")


def period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.period_bounds(_expenses(spark, base_dir))


def boundary_period_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.boundary_period_pairs(_expenses(spark, base_dir))


def operator_period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.operator_period_totals(_expenses(spark, base_dir))


def period_peer_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.period_peer_average(_expenses(spark, base_dir))


def above_average_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.above_average_operators(_expenses(spark, base_dir))


def above_average_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.above_average_count(_expenses(spark, base_dir))


def state_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.state_totals(_expenses(spark, base_dir), _operators(spark, base_dir))


def states_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.states_top5(_expenses(spark, base_dir), _operators(spark, base_dir))


def growth_all_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.growth_all_operators(_expenses(spark, base_dir), _operators(spark, base_dir))


def growth_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.growth_top5(_expenses(spark, base_dir), _operators(spark, base_dir))


def state_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.state_category_totals(_expenses(spark, base_dir), _operators(spark, base_dir))


def state_operator_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.state_operator_count_approx(_expenses(spark, base_dir), _operators(spark, base_dir))


def warehouse_summary_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.warehouse_summary_rebuild(_expenses(spark, base_dir), _operators(spark, base_dir))


def integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.integrity_check(_operators(spark, base_dir), _expenses(spark, base_dir))


def operator_quarter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.operator_quarter_totals(_expenses(spark, base_dir))


def next_quarter_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.next_quarter_forecast(_expenses(spark, base_dir))


def global_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.global_stats(_expenses(spark, base_dir))


def top_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.top_operators(_summary(spark, base_dir))


def dashboard_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.dashboard_stats(_expenses(spark, base_dir), _summary(spark, base_dir))


def quarter_over_quarter_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.quarter_over_quarter_change(_expenses(spark, base_dir))


def category_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.category_share_by_state(_expenses(spark, base_dir), _operators(spark, base_dir))


def expense_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.expense_concentration(_expenses(spark, base_dir))


def operator_growth_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.operator_growth_by_category(_expenses(spark, base_dir), _operators(spark, base_dir))


def operator_search_page(spark: SparkSession, base_dir: str, search: str | None = DEFAULT_SEARCH,
                         page: int = DEFAULT_PAGE, limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    return lookup.operator_search_page(_operators(spark, base_dir), search, page, limit)


def operator_count(spark: SparkSession, base_dir: str, search: str | None = DEFAULT_SEARCH,
                   limit: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    return lookup.operator_count(_operators(spark, base_dir), search, limit)


def tax_id_of(spark: SparkSession, base_dir: str, registry_id: int) -> str | None:
    """Tax id the dimension stores for one operator id (lowest row if repeated): one scalar."""
    row = (_operators(spark, base_dir).filter(F.col("registry_id") == F.lit(registry_id))
           .orderBy("tax_id").select("tax_id").first())
    return row[0] if row else None


def operator_by_tax_id(spark: SparkSession, base_dir: str, tax_id: str | None = None) -> DataFrame:
    """Operator lookup by exact tax id; by default the featured operator's own tax id."""
    if tax_id is None:
        tax_id = tax_id_of(spark, base_dir, FEATURED_REGISTRY_ID)
    return lookup.operator_by_tax_id(_operators(spark, base_dir), tax_id or "")


def operator_expense_history(spark: SparkSession, base_dir: str, tax_id: str | None = None) -> DataFrame:
    """Expense history by exact tax id; by default the featured operator's history."""
    if tax_id is None:
        tax_id = tax_id_of(spark, base_dir, FEATURED_REGISTRY_ID)
    return lookup.operator_expense_history(_operators(spark, base_dir), _expenses(spark, base_dir),
                                           tax_id or "")


def account_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.account_drilldown(_expenses(spark, base_dir))


def bulk_operator_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense history of every operator whose tax id the registry lists."""
    listed = read_table(spark, base_dir, "operator_registry").select(integer_text(F.col("cnpj")).alias("tax_id"))
    return lookup.bulk_operator_history(listed, _operators(spark, base_dir), _expenses(spark, base_dir))
