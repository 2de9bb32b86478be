"""Point lookups and paging over the warehouse: search, counts, tax-id lookup and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.files import stored
from .registry import TAX_ID_NORMALIZE_SQL

OPERATOR_COLUMNS = ["registry_id", "tax_id", "legal_name", "category", "state"]
HISTORY_COLUMNS = ["year", "period", "account", "description", "amount"]


def _search_candidates(operators: DataFrame, search: str | None) -> DataFrame:
    """Operators with a usable tax id, optionally matching `search` in name or tax id.

    Matching ignores case but not accents; '%' and '_' in the search act as wildcards, while a
    backslash is taken literally.
    """
    cands = operators.filter(F.col("tax_id").isNotNull() & (F.col("tax_id") != ""))
    if search:
        pattern = "%" + search.replace("\\", "\\\\") + "%"
        cands = cands.filter(F.col("legal_name").ilike(pattern) | F.col("tax_id").ilike(pattern))
    return cands


def operator_search_page(operators: DataFrame, search: str | None = None, page: int = 1,
                         limit: int = 10) -> DataFrame:
    """One page of matching operators in registry_id order, with the total match count.

    The page is a distributed top-k with an offset; the count is a scalar subquery.
    """
    if page < 1:
        raise ValueError("page must be at least 1")
    if limit < 1:
        raise ValueError("limit must be at least 1")
    cands = _search_candidates(operators, search)
    total = cands.agg(F.count("*")).scalar()
    rows = cands.select(*OPERATOR_COLUMNS).orderBy("registry_id").offset((page - 1) * limit).limit(limit)
    return rows.select(*OPERATOR_COLUMNS, F.lit(page).alias("page"), F.lit(limit).alias("page_size"),
                       total.alias("total"))


def operator_search_page_sql(search: str | None = None, page: int = 1, limit: int = 10) -> str:
    where = "tax_id IS NOT NULL AND tax_id <> ''"
    if search:
        s = search.replace("'", "''")
        where += f" AND (legal_name ILIKE '%{s}%' ESCAPE '\\' OR tax_id ILIKE '%{s}%' ESCAPE '\\')"
    return f"""
    WITH c AS (SELECT * FROM wh_operators WHERE {where})
    SELECT registry_id, tax_id, legal_name, category, state, {page} AS page, {limit} AS page_size,
           (SELECT count(*) FROM c) AS total
    FROM c ORDER BY registry_id LIMIT {limit} OFFSET {(page - 1) * limit}
    """


def operator_count(operators: DataFrame, search: str | None = None, limit: int = 10) -> DataFrame:
    """Number of matching operators and of pages of `limit` rows (0 pages when none match)."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    total = _search_candidates(operators, search).agg(F.count("*").alias("total"))
    pages = F.floor((F.col("total") + F.lit(limit - 1)) / F.lit(limit)).cast("bigint")
    return total.select("total", pages.alias("pages"))


def operator_count_sql(search: str | None = None, limit: int = 10) -> str:
    where = "tax_id IS NOT NULL AND tax_id <> ''"
    if search:
        s = search.replace("'", "''")
        where += f" AND (legal_name ILIKE '%{s}%' OR tax_id ILIKE '%{s}%')"
    return f"""
    SELECT count(*) AS total, CAST(ceil(count(*) / {limit}) AS BIGINT) AS pages
    FROM wh_operators WHERE {where}
    """


def operator_by_tax_id(operators: DataFrame, tax_id: str) -> DataFrame:
    """The operator whose tax id equals `tax_id` exactly; empty when none, an error when several."""
    matches = operators.filter(F.col("tax_id") == F.lit(tax_id)).select(*OPERATOR_COLUMNS)
    if matches.limit(2).count() > 1:
        raise ValueError(f"tax id {tax_id!r} belongs to more than one operator")
    return matches


def resolve_operator(operators: DataFrame, tax_id: str):
    """Lowest registry_id carrying exactly this tax id, or None. Returns one scalar."""
    row = operators.filter(F.col("tax_id") == F.lit(tax_id)).agg(F.min("registry_id")).first()
    return row[0] if row else None


def operator_expense_history(operators: DataFrame, expenses: DataFrame, tax_id: str) -> DataFrame:
    """Every expense line of the operator with this tax id, newest year and period first.

    The id is resolved first so the fact scan filters on registry_id, which Parquet row-group
    statistics can skip on.
    """
    registry_id = resolve_operator(operators, tax_id)
    lines = expenses.select("registry_id", *HISTORY_COLUMNS)
    if registry_id is None:
        lines = lines.limit(0)
    else:
        lines = lines.filter(F.col("registry_id") == F.lit(registry_id))
    # Year and period have few distinct values; the extra keys only order ties (free to come in
    # any order) and let the range-partitioned sort split a very large operator's lines.
    return (lines.select(*HISTORY_COLUMNS)
            .orderBy(F.col("year").desc_nulls_first(), F.col("period").desc_nulls_first(),
                     "account", "description", "amount"))


def bulk_operator_history(tax_ids: DataFrame, operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Expense lines of every operator in a list of tax ids (``tax_id``), in one pass over the facts.

    Each distinct id is looked up as in ``operator_expense_history``. An operator without lines gives one
    row without a line, an unknown id one without an operator too. The facts meet the requested operators
    in an inner join: a short list is broadcast, and for a long one Spark filters the facts by a Bloom
    filter of the ids before it shuffles them.
    """
    requests = tax_ids.select("tax_id").filter(F.col("tax_id").isNotNull()).distinct()
    known = operators.groupBy("tax_id").agg(F.min("registry_id").alias("registry_id"))
    resolved = stored(requests.join(known, "tax_id", "left"), "requested-operators")
    bounds = resolved.agg(F.min("registry_id"), F.max("registry_id")).first()
    # The bounds let scans skip row groups, and the planner builds Bloom filters only from filtered tables.
    wanted = resolved.filter(F.col("registry_id").between(*bounds))
    lines = expenses.select("registry_id", "expense_id", "year", "period", "account", "description", "amount").join(wanted, "registry_id")
    filed = stored(expenses.select("registry_id").join(wanted, "registry_id", "left_semi").distinct(), "operators-with-lines")
    return lines.select("tax_id", "registry_id", "expense_id", "year", "period", "account", "description", "amount").unionByName(
        resolved.join(filed, "registry_id", "left_anti"), allowMissingColumns=True)


BULK_OPERATOR_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT tax_id FROM ({TAX_ID_NORMALIZE_SQL}) t WHERE tax_id IS NOT NULL),
o AS (SELECT r.tax_id, min(w.registry_id) AS registry_id FROM r LEFT JOIN wh_operators w USING (tax_id) GROUP BY 1)
SELECT o.tax_id, o.registry_id, e.expense_id, e.year, e.period, e.account, e.description, e.amount
FROM o LEFT JOIN wh_expenses e USING (registry_id)
"""


def operator_expense_history_sql(tax_id: str) -> str:
    t = tax_id.replace("'", "''")
    return f"""
    SELECT e.year, e.period, e.account, e.description, e.amount FROM wh_expenses e
    WHERE e.registry_id = (SELECT min(registry_id) FROM wh_operators WHERE tax_id = '{t}')
    ORDER BY e.year DESC NULLS FIRST, e.period DESC NULLS FIRST
    """


def operator_by_tax_id_sql(tax_id: str) -> str:
    t = tax_id.replace("'", "''")
    return f"SELECT registry_id, tax_id, legal_name, category, state FROM wh_operators WHERE tax_id = '{t}'"


def featured_operator_sql(registry_id: int) -> str:
    """Lookup by the tax id that one operator id carries in the dimension."""
    return f"""
    SELECT registry_id, tax_id, legal_name, category, state FROM wh_operators
    WHERE tax_id = (SELECT min(tax_id) FROM wh_operators WHERE registry_id = {int(registry_id)})
    """


def featured_history_sql(registry_id: int) -> str:
    """History of the operator resolved from one operator id's tax id."""
    return f"""
    SELECT e.year, e.period, e.account, e.description, e.amount FROM wh_expenses e
    WHERE e.registry_id = (SELECT min(registry_id) FROM wh_operators
                           WHERE tax_id = (SELECT min(tax_id) FROM wh_operators WHERE registry_id = {int(registry_id)}))
    """
