"""Warehouse model: the summary, the operator dimension and the expense facts.

Each builder returns a lazy DataFrame; `check_*` functions compute what must hold before a
stored table is replaced, as aggregates that return one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import integer_text
from ..functions.money import STORED_AMOUNT_TYPE, to_stored_amount
from .ranking import dense_order_rank
from .registry import ENRICHED_SQL

MAX_ACCOUNT_LENGTH = 50
MAX_DESCRIPTION_LENGTH = 255
SUMMARY_COLUMNS = ["legal_name", "state", "total", "mean", "stddev"]
OPERATOR_COLUMNS = ["registry_id", "tax_id", "legal_name", "category", "state"]
EXPENSE_COLUMNS = ["registry_id", "period", "year", "account", "description", "amount"]


def expense_summary(enriched: DataFrame, grain: str = "line") -> DataFrame:
    """Total, mean and sample deviation per (legal_name, state), rounded to cents.

    With grain 'line' the mean and deviation are over expense lines; with grain 'period' they
    are over the group's per-period totals (the average quarter). An all-null group totals 0;
    a one-value group has no deviation.
    """
    keyed = enriched.filter(F.col("legal_name").isNotNull() & F.col("state").isNotNull())
    if grain == "period":
        keyed = (keyed.groupBy("legal_name", "state", "period")
                 .agg(F.sum("amount").alias("amount")))
    elif grain != "line":
        raise ValueError("grain must be 'line' or 'period'")
    return keyed.groupBy("legal_name", "state").agg(
        F.round(F.coalesce(F.sum("amount"), F.lit(0)), 2).cast(STORED_AMOUNT_TYPE).alias("total"),
        F.round(F.avg("amount"), 2).cast(STORED_AMOUNT_TYPE).alias("mean"),
        F.round(F.stddev_samp("amount"), 2).cast(STORED_AMOUNT_TYPE).alias("stddev"))


def ranked_summary(summary: DataFrame) -> DataFrame:
    """The summary numbered by total descending, then legal_name and state, with a distributed sort."""
    order = [F.col("total").desc_nulls_first(), F.col("legal_name").asc(), F.col("state").asc()]
    return dense_order_rank(summary, order).select(*SUMMARY_COLUMNS, "rank")


def operator_dimension(enriched: DataFrame) -> DataFrame:
    """One row per operator id with a usable tax id, from the enriched lines.

    Per id the smallest (tax_id, legal_name, category, state), nulls last, is kept; `min` over
    a struct merges partially, so a frequent id is not gathered in one place. The tax id is
    then rewritten as integer text and rows without an id above 0 or a tax id go.
    """
    def nulls_last(c):
        return [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]

    rows = enriched.select(F.coalesce(F.col("registry_id"), F.lit(0)).cast("bigint").alias("registry_id"),
                           "tax_id", "legal_name", "category", "state")
    best = rows.groupBy("registry_id").agg(F.min(F.struct(
        *nulls_last("tax_id"), *nulls_last("legal_name"), *nulls_last("category"), *nulls_last("state")))
        .alias("m"))
    dim = best.select("registry_id", integer_text(F.col("m.tax_id")).alias("tax_id"),
                      F.col("m.legal_name").alias("legal_name"), F.col("m.category").alias("category"),
                      F.col("m.state").alias("state"))
    return dim.filter((F.col("registry_id") > 0) & F.col("tax_id").isNotNull())


def check_operator_dimension(dim: DataFrame) -> dict:
    """Counts that must be zero before the dimension replaces the stored one."""
    row = dim.agg(F.count("*").alias("rows"),
                  (F.count("*") - F.count_distinct("registry_id")).alias("duplicate_ids"),
                  F.count_if(F.col("registry_id").isNull() | F.col("tax_id").isNull()).alias("null_keys")).first()
    return row.asDict()


def dimension_changes(stored: DataFrame, new: DataFrame, expenses: DataFrame) -> DataFrame:
    """Operators that a refresh would add, remove or change, with their number of stored lines."""
    columns = ["tax_id", "legal_name", "category", "state"]
    old_rows, new_rows = (df.select("registry_id", F.struct(*columns).alias(name)) for df, name in ((stored, "old"), (new, "new")))
    both = old_rows.join(new_rows, "registry_id", "full")
    differing = F.filter(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns)),
                         lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = both.select("registry_id", change.alias("change"), F.when(change == "changed", differing).otherwise(
        F.array().cast("array<string>")).alias("changed_columns")).filter(F.col("change").isNotNull())
    lines = expenses.groupBy("registry_id").agg(F.count("*").alias("stored_lines"))
    return found.join(lines, "registry_id", "left").select(
        "registry_id", "change", "changed_columns", F.coalesce("stored_lines", F.lit(0)).alias("stored_lines"))


def expense_facts(enriched: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enriched lines of operators in the dimension, amounts rounded to the stored precision.

    A semi-join keeps each line once whatever the dimension holds; overflowing amounts come
    out null here and are caught by `check_expense_facts` before anything is written.
    """
    kept = enriched.join(dimension.select("registry_id"), "registry_id", "left_semi")
    return kept.select("registry_id", "period", "year", "account", "description",
                       to_stored_amount(F.col("amount")).alias("amount"),
                       F.col("amount").isNotNull().alias("_had_amount"))


def check_expense_facts(facts: DataFrame) -> dict:
    """Counts of amounts that overflow and of over-long texts (all must be zero)."""
    row = facts.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_had_amount") & F.col("amount").isNull()).alias("amount_overflow"),
        F.count_if(F.length("account") > MAX_ACCOUNT_LENGTH).alias("long_account"),
        F.count_if(F.length("description") > MAX_DESCRIPTION_LENGTH).alias("long_description")).first()
    return row.asDict()


# Reference SQL (DuckDB, views named as the source tables).

SUMMARY_SQL = f"""
WITH s AS (
  SELECT legal_name, state, CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(15,2)) AS total,
         CAST(round(avg(amount), 2) AS DECIMAL(15,2)) AS mean,
         CAST(round(stddev_samp(amount), 2) AS DECIMAL(15,2)) AS stddev
  FROM ({ENRICHED_SQL}) e WHERE legal_name IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY total DESC, legal_name, state) AS INTEGER) AS rank FROM s
"""

_INT_TEXT_SQL = """CASE WHEN NOT regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.0+)?') THEN NULL
     WHEN ltrim(regexp_extract(trim({c}), '^[+-]?([0-9]+)', 1), '0') = '' THEN '0'
     ELSE (CASE WHEN trim({c}) LIKE '-%' THEN '-' ELSE '' END)
          || ltrim(regexp_extract(trim({c}), '^[+-]?([0-9]+)', 1), '0') END"""

OPERATORS_SQL = f"""
WITH e AS (SELECT CAST(coalesce(registry_id, 0) AS BIGINT) AS registry_id, tax_id, legal_name, category, state
           FROM ({ENRICHED_SQL}) x),
r AS (SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY tax_id NULLS LAST, legal_name NULLS LAST,
                                   category NULLS LAST, state NULLS LAST) AS rn FROM e)
SELECT registry_id, {_INT_TEXT_SQL.format(c='tax_id')} AS tax_id, legal_name, category, state
FROM r WHERE rn = 1 AND registry_id > 0 AND {_INT_TEXT_SQL.format(c='tax_id')} IS NOT NULL
"""

EXPENSES_SQL = f"""
WITH d AS ({OPERATORS_SQL})
SELECT registry_id, period, year, account, description, CAST(round(amount, 2) AS DECIMAL(15,2)) AS amount
FROM ({ENRICHED_SQL}) e WHERE registry_id IN (SELECT registry_id FROM d)
"""
