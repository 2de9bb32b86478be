"""Analytics over the warehouse fact table (expenses), its dimension (operators) and the summary.

Every aggregate that feeds a join is computed first, per operator, so joins and the later
grouping see one row per operator instead of one per expense line. Sums and counts aggregate
partially on the map side, so an operator holding a large share of the lines does not land on
one task. Joins to the dimension carry no broadcast hint: Spark broadcasts it only when its
measured size is under the broadcast threshold and shuffles it otherwise.

Each query also has DuckDB SQL over views named as the tables (``*_SQL``), used by the tests
as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import quarter_index, quarter_start
from .moments import amount_moments, merge_moments, moment_statistics
from .ranking import top_k

TOTAL_TYPE = "decimal(25,2)"


def _facts(expenses: DataFrame) -> DataFrame:
    return expenses.select("registry_id", "period", "amount")


def period_bounds(expenses: DataFrame) -> DataFrame:
    """First and last non-null period of the whole table (null, null when there is none)."""
    return expenses.agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))


PERIOD_BOUNDS_SQL = """
SELECT min(period) AS first_period, max(period) AS last_period FROM wh_expenses
"""


def operator_period_totals(expenses: DataFrame) -> DataFrame:
    """Sum of amount per (operator, period); a null period is a group of its own."""
    return (_facts(expenses).groupBy("registry_id", "period")
            .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total")))


OPERATOR_PERIOD_TOTALS_SQL = """
SELECT registry_id, period, CAST(sum(amount) AS DECIMAL(25,2)) AS total
FROM wh_expenses GROUP BY registry_id, period
"""


def _period_stats(totals: DataFrame) -> DataFrame:
    """Per period: sum and number of the non-null operator totals (one row per period)."""
    return totals.groupBy("period").agg(F.sum("total").alias("_period_sum"),
                                        F.count("total").alias("_period_n"))


def _with_period_stats(totals: DataFrame) -> DataFrame:
    # The per-period table has one row per distinct period; the null period must match itself.
    stats = _period_stats(totals).withColumnRenamed("period", "_p")
    return totals.join(stats, totals["period"].eqNullSafe(stats["_p"]), "left").drop("_p")


def period_peer_average(expenses: DataFrame) -> DataFrame:
    """Each operator's period total beside the mean operator total of that period."""
    joined = _with_period_stats(operator_period_totals(expenses))
    average = (F.col("_period_sum") / F.col("_period_n")).cast("double")
    return joined.select("registry_id", "period", "total", average.alias("period_average"))


PERIOD_PEER_AVERAGE_SQL = """
WITH t AS (SELECT registry_id, period, sum(amount) AS total FROM wh_expenses GROUP BY 1, 2)
SELECT registry_id, period, CAST(total AS DECIMAL(25,2)) AS total,
       CAST(avg(total) OVER (PARTITION BY period) AS DOUBLE) AS period_average
FROM t
"""


def above_average_operators(expenses: DataFrame, min_periods: int = 2) -> DataFrame:
    """Operators strictly above their period's average in at least `min_periods` periods.

    The test is exact: total * n > sum of the n non-null totals, so ties never count.
    """
    joined = _with_period_stats(operator_period_totals(expenses))
    above = (F.col("total") * F.col("_period_n").cast("decimal(20,0)")) > F.col("_period_sum")
    return (joined.filter(above).groupBy("registry_id").agg(F.count("*").alias("periods"))
            .filter(F.col("periods") >= min_periods))


ABOVE_AVERAGE_OPERATORS_SQL = """
WITH t AS (SELECT registry_id, period, sum(amount) AS total FROM wh_expenses GROUP BY 1, 2),
p AS (SELECT period, sum(total) AS s, count(total) AS n FROM t GROUP BY period)
SELECT t.registry_id, count(*) AS periods
FROM t JOIN p ON t.period IS NOT DISTINCT FROM p.period
WHERE t.total * p.n > p.s
GROUP BY t.registry_id HAVING count(*) >= 2
"""


def above_average_count(expenses: DataFrame, min_periods: int = 2) -> DataFrame:
    """How many operators beat their period's average in at least `min_periods` periods."""
    return above_average_operators(expenses, min_periods).agg(F.count("*").alias("operators"))


ABOVE_AVERAGE_COUNT_SQL = f"SELECT count(*) AS operators FROM ({ABOVE_AVERAGE_OPERATORS_SQL}) q"


def boundary_period_pairs(expenses: DataFrame) -> DataFrame:
    """Per operator, totals in the table's first and last period, for operators in both.

    The bounds are scalar subqueries evaluated once; one pass over the lines of the two
    periods then sums both sides, with presence flags so all-null sums stay null.
    """
    bounds = period_bounds(expenses)
    first = bounds.select("first_period").scalar()
    last = bounds.select("last_period").scalar()
    in_first = F.col("period") == first
    in_last = F.col("period") == last
    lines = _facts(expenses).filter(in_first | in_last)
    pairs = lines.groupBy("registry_id").agg(
        F.sum(F.when(in_first, F.col("amount"))).cast(TOTAL_TYPE).alias("first_total"),
        F.sum(F.when(in_last, F.col("amount"))).cast(TOTAL_TYPE).alias("last_total"),
        F.max(in_first.cast("int")).alias("_has_first"),
        F.max(in_last.cast("int")).alias("_has_last"),
    )
    return (pairs.filter((F.col("_has_first") == 1) & (F.col("_has_last") == 1))
            .drop("_has_first", "_has_last"))


def growth_all_operators(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Percent growth from the first to the last period, per operator present in both.

    Computed in decimals and rounded half away from zero; a zero or null base, or a null
    last total, leaves the operator out.
    """
    pairs = boundary_period_pairs(expenses)
    named = pairs.join(operators.select("registry_id", "legal_name"), "registry_id", "inner")
    growth = F.try_divide((F.col("last_total") - F.col("first_total")) * F.lit(100), F.col("first_total"))
    return (named.filter((F.col("first_total") != 0) & F.col("last_total").isNotNull())
            .select("registry_id", "legal_name", "first_total", "last_total",
                    F.round(growth, 2).cast("double").alias("growth_pct")))


def growth_top5(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The k operators with the highest growth, ties by registry_id, ranked from 1."""
    growth = growth_all_operators(expenses, operators)
    ranked = top_k(growth, k, [F.col("growth_pct").desc(), F.col("registry_id").asc()])
    return ranked.select("rank", "registry_id", "legal_name", "first_total", "last_total", "growth_pct")


def _operator_totals(expenses: DataFrame) -> DataFrame:
    """Per operator: sum of amount and number of lines, before any join."""
    return (expenses.groupBy("registry_id")
            .agg(F.sum("amount").alias("_total"), F.count("*").alias("_lines")))


def _joined_operator_totals(expenses: DataFrame, operators: DataFrame, *attrs: str) -> DataFrame:
    dim = operators.select("registry_id", *attrs)
    return _operator_totals(expenses).join(dim, "registry_id", "inner")


def state_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per state: total expense, distinct operators and total per operator."""
    j = _joined_operator_totals(expenses, operators, "state")
    agg = j.groupBy("state").agg(F.sum("_total").cast(TOTAL_TYPE).alias("total"),
                                 F.count_distinct("registry_id").alias("operators"))
    per_operator = F.round(F.col("total") / F.col("operators"), 2).cast("double")
    return agg.select("state", "total", "operators", per_operator.alias("per_operator"))


STATE_TOTALS_SQL = """
SELECT o.state, CAST(sum(e.amount) AS DECIMAL(25,2)) AS total,
       count(DISTINCT e.registry_id) AS operators,
       CAST(round(sum(e.amount) / count(DISTINCT e.registry_id), 2) AS DOUBLE) AS per_operator
FROM wh_expenses e JOIN wh_operators o USING (registry_id) GROUP BY o.state
"""


def states_top5(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest total (a null total first), ties by state."""
    ranked = top_k(state_totals(expenses, operators), k,
                   [F.col("total").desc_nulls_first(), F.col("state").asc()])
    return ranked.select("rank", "state", "total", "operators", "per_operator")


STATES_TOP5_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, state) AS INTEGER) AS rank, *
FROM ({STATE_TOTALS_SQL}) s ORDER BY total DESC NULLS FIRST, state LIMIT 5
"""


def state_category_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per (state, category): total, line count and distinct operators."""
    j = _joined_operator_totals(expenses, operators, "state", "category")
    return j.groupBy("state", "category").agg(
        F.sum("_total").cast(TOTAL_TYPE).alias("total"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count_distinct("registry_id").alias("operators"))


STATE_CATEGORY_TOTALS_SQL = """
SELECT o.state, o.category, CAST(sum(e.amount) AS DECIMAL(25,2)) AS total, count(*) AS lines,
       count(DISTINCT e.registry_id) AS operators
FROM wh_expenses e JOIN wh_operators o USING (registry_id) GROUP BY o.state, o.category
"""


def state_operator_count_approx(expenses: DataFrame, operators: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact total and a HyperLogLog++ estimate of the distinct operators.

    With a relative standard deviation of 1% the estimate stays well inside 5% of the exact
    count; sketches merge map-side, so no state's operators are gathered in one place.
    """
    j = _joined_operator_totals(expenses, operators, "state")
    return j.groupBy("state").agg(
        F.sum("_total").cast(TOTAL_TYPE).alias("total"),
        F.approx_count_distinct("registry_id", rsd).cast("double").alias("approx_operators"))


STATE_OPERATOR_COUNT_APPROX_SQL = """
SELECT o.state, CAST(sum(e.amount) AS DECIMAL(25,2)) AS total,
       CAST(count(DISTINCT e.registry_id) AS DOUBLE) AS approx_operators
FROM wh_expenses e JOIN wh_operators o USING (registry_id) GROUP BY o.state
"""


def warehouse_summary_rebuild(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Total, per-line mean and sample deviation per (legal_name, state), from facts and dimension.

    Lines are first reduced to the moments of each operator, so one row per operator is joined.
    """
    named = operators.select("registry_id", "legal_name", "state").filter(F.col("legal_name").isNotNull())
    group = ["legal_name", "state"]
    merged = merge_moments(amount_moments(expenses, ["registry_id"]).join(named, "registry_id"), group)
    return merged.select(*group, *moment_statistics(TOTAL_TYPE))


WAREHOUSE_SUMMARY_REBUILD_SQL = """
SELECT o.legal_name, o.state,
       CAST(round(coalesce(sum(e.amount), 0), 2) AS DECIMAL(25,2)) AS total,
       CAST(round(avg(e.amount), 2) AS DECIMAL(25,2)) AS mean,
       CAST(round(stddev_samp(e.amount), 2) AS DECIMAL(25,2)) AS stddev
FROM wh_expenses e JOIN wh_operators o USING (registry_id)
WHERE o.legal_name IS NOT NULL GROUP BY o.legal_name, o.state
"""


def integrity_check(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Key violations: duplicate and null operator ids, and expense lines without an operator."""
    ids = operators.select("registry_id")
    duplicates = (ids.filter(F.col("registry_id").isNotNull()).groupBy("registry_id")
                  .agg(F.count("*").alias("n")).filter(F.col("n") > 1)
                  .select(F.lit("duplicate_operator").alias("kind"), "registry_id", "n"))
    nulls = (ids.filter(F.col("registry_id").isNull()).agg(F.count("*").alias("n"))
             .filter(F.col("n") > 0)
             .select(F.lit("null_operator").alias("kind"), F.lit(None).cast("bigint").alias("registry_id"), "n"))
    known = ids.filter(F.col("registry_id").isNotNull()).distinct()
    orphans = (expenses.groupBy("registry_id").agg(F.count("*").alias("n"))
               .join(known, "registry_id", "left_anti")
               .select(F.lit("orphan_expense").alias("kind"), "registry_id", "n"))
    return duplicates.unionByName(nulls).unionByName(orphans)


INTEGRITY_CHECK_SQL = """
SELECT 'duplicate_operator' AS kind, registry_id, count(*) AS n FROM wh_operators
WHERE registry_id IS NOT NULL GROUP BY registry_id HAVING count(*) > 1
UNION ALL
SELECT 'null_operator', NULL, count(*) FROM wh_operators WHERE registry_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'orphan_expense', e.registry_id, count(*) FROM wh_expenses e
WHERE NOT EXISTS (SELECT 1 FROM wh_operators o WHERE o.registry_id = e.registry_id)
GROUP BY e.registry_id
"""


def operator_quarter_totals(expenses: DataFrame) -> DataFrame:
    """Sum and line count per operator and calendar quarter (first and last days fall together)."""
    return (_facts(expenses).filter(F.col("period").isNotNull())
            .groupBy("registry_id", quarter_start(F.col("period")).alias("quarter_start"))
            .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total"), F.count("*").alias("lines")))


OPERATOR_QUARTER_TOTALS_SQL = """
SELECT registry_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter_start,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(*) AS lines
FROM wh_expenses WHERE period IS NOT NULL GROUP BY 1, 2
"""


def next_quarter_forecast(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Least-squares linear trend of each operator's quarterly totals, one quarter past the last.

    Quarters are indexed t = 4 * year + quarter; the target is the latest quarter of the whole
    table plus one. Slope and intercept are Spark's regression aggregates, which merge
    partially, so a large operator's quarters never gather on one task.
    """
    lines = (_facts(expenses).filter(F.col("period").isNotNull() & F.col("amount").isNotNull())
             .select("registry_id", quarter_index(F.col("period")).alias("t"), "amount"))
    latest = lines.agg(F.max("t")).scalar()
    per_quarter = lines.groupBy("registry_id", "t").agg(F.sum("amount").cast("double").alias("y"))
    fit = per_quarter.groupBy("registry_id").agg(
        F.count("*").alias("quarters"),
        F.regr_slope("y", F.col("t").cast("double")).alias("_b"),
        F.regr_intercept("y", F.col("t").cast("double")).alias("_a"))
    return (fit.filter(F.col("quarters") >= min_quarters)
            .select("registry_id", "quarters",
                    (F.col("_a") + F.col("_b") * (latest + 1).cast("double")).alias("forecast")))


NEXT_QUARTER_FORECAST_SQL = """
WITH l AS (SELECT registry_id, year(period) * 4 + quarter(period) AS t, amount FROM wh_expenses
           WHERE period IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT registry_id, t, CAST(sum(amount) AS DOUBLE) AS y FROM l GROUP BY 1, 2),
m AS (SELECT max(t) AS mt FROM l)
SELECT registry_id, count(*) AS quarters,
       regr_intercept(y, t) + regr_slope(y, t) * (max(m.mt) + 1) AS forecast
FROM q, m GROUP BY registry_id HAVING count(*) >= 3
"""


def global_stats(expenses: DataFrame) -> DataFrame:
    """Sum and per-line average of all amounts (both null when no amount is present)."""
    return expenses.agg(F.sum("amount").cast(TOTAL_TYPE).alias("total"),
                        F.avg("amount").cast("double").alias("mean"))


GLOBAL_STATS_SQL = """
SELECT CAST(sum(amount) AS DECIMAL(25,2)) AS total, CAST(avg(amount) AS DOUBLE) AS mean FROM wh_expenses
"""

def _summary_order():
    return [F.col("total").desc_nulls_first(), F.col("legal_name").asc(),
            F.col("state").asc(), F.col("summary_id").asc()]


def top_operators(summary: DataFrame, k: int = 5) -> DataFrame:
    """The k summary rows with the largest total, ties by legal_name, state, summary_id."""
    return top_k(summary, k, _summary_order()).select("rank", "summary_id", "legal_name", "state", "total")


TOP_OPERATORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, legal_name, state, summary_id) AS INTEGER) AS rank,
       summary_id, legal_name, state, total
FROM wh_summary ORDER BY total DESC NULLS FIRST, legal_name, state, summary_id LIMIT 5
"""


def dashboard_stats(expenses: DataFrame, summary: DataFrame, k: int = 5) -> DataFrame:
    """One row: fact total and per-line mean, and the top k summary rows as (name, total) pairs.

    The top-k list is built from at most k rows and attached as a scalar subquery, so no
    join or unbounded collection is involved.
    """
    top = top_k(summary, k, _summary_order())
    pairs = top.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "legal_name", "total"))),
        lambda x: F.struct(x["legal_name"].alias("legal_name"), x["total"].alias("total"))))
    stats = expenses.agg(F.sum("amount").cast(TOTAL_TYPE).alias("total_expenses"),
                         F.avg("amount").cast("double").alias("mean_expense"))
    return stats.select("total_expenses", "mean_expense", pairs.scalar().alias("top5"))


DASHBOARD_STATS_SQL = """
WITH t AS (SELECT legal_name, total, state, summary_id FROM wh_summary
           ORDER BY total DESC NULLS FIRST, legal_name, state, summary_id LIMIT 5)
SELECT CAST(sum(amount) AS DECIMAL(25,2)) AS total_expenses, CAST(avg(amount) AS DOUBLE) AS mean_expense,
       (SELECT list({'legal_name': legal_name, 'total': total}
                    ORDER BY total DESC NULLS FIRST, legal_name, state, summary_id) FROM t) AS top5
FROM wh_expenses
"""


def quarter_over_quarter_change(expenses: DataFrame) -> DataFrame:
    """Per operator and calendar quarter: total, the previous filed quarter's total, % change.

    The window runs over per-quarter totals partitioned by operator, so each partition holds one
    row per quarter of one operator, however many lines it filed. The change is null without a
    previous quarter or when that total is zero or null; rounded half away from zero.
    """
    per_quarter = operator_quarter_totals(expenses).select("registry_id", "quarter_start", "total")
    previous = F.lag("total").over(Window.partitionBy("registry_id").orderBy("quarter_start"))
    with_prev = per_quarter.withColumn("previous_total", previous)
    change = F.try_divide((F.col("total") - F.col("previous_total")) * F.lit(100), F.col("previous_total"))
    return with_prev.select("registry_id", "quarter_start", "total", "previous_total",
                            F.when(F.col("previous_total") != 0, F.round(change, 2)).cast("double")
                            .alias("change_pct"))


QUARTER_OVER_QUARTER_CHANGE_SQL = """
WITH q AS (SELECT registry_id, CAST(date_trunc('quarter', period) AS DATE) AS quarter_start,
                  CAST(sum(amount) AS DECIMAL(25,2)) AS total
           FROM wh_expenses WHERE period IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(total) OVER (PARTITION BY registry_id ORDER BY quarter_start) AS previous_total FROM q)
SELECT registry_id, quarter_start, total, previous_total,
       CASE WHEN previous_total <> 0
            THEN CAST(round((total - previous_total) * 100 / previous_total, 2) AS DOUBLE) END AS change_pct
FROM p
"""


def category_share_by_state(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Each operator category's share of its state's total expense, in percent (2 places)."""
    per_cat = (_joined_operator_totals(expenses, operators, "state", "category")
               .groupBy("state", "category").agg(F.sum("_total").cast(TOTAL_TYPE).alias("total")))
    state_sum = per_cat.groupBy("state").agg(F.sum("total").alias("_state_total"))
    j = per_cat.join(state_sum, per_cat["state"].eqNullSafe(state_sum["state"]), "left").drop(state_sum["state"])
    share = F.try_divide(F.col("total") * F.lit(100), F.col("_state_total"))
    return j.select("state", "category", "total",
                    F.when(F.col("_state_total") != 0, F.round(share, 2)).cast("double").alias("share_pct"))


CATEGORY_SHARE_BY_STATE_SQL = """
WITH c AS (SELECT o.state, o.category, CAST(sum(e.amount) AS DECIMAL(25,2)) AS total
           FROM wh_expenses e JOIN wh_operators o USING (registry_id) GROUP BY 1, 2),
s AS (SELECT state, sum(total) AS st FROM c GROUP BY state)
SELECT c.state, c.category, c.total,
       CASE WHEN s.st <> 0 THEN CAST(round(c.total * 100 / s.st, 2) AS DOUBLE) END AS share_pct
FROM c LEFT JOIN s ON c.state IS NOT DISTINCT FROM s.state
"""


def expense_concentration(expenses: DataFrame) -> DataFrame:
    """Per period: operators, total, Herfindahl-Hirschman index and the largest operator's share.

    Shares are operator totals over the period total (operators with a null total are left
    out); HHI is the sum of squared shares times 10,000. Both are null for a zero period total.
    Only per-operator totals are aggregated per period, so no period gathers its lines.
    """
    totals = (operator_period_totals(expenses)
              .filter(F.col("period").isNotNull() & F.col("total").isNotNull()))
    per_period = totals.groupBy("period").agg(
        F.count("*").alias("operators"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.sum(F.pow(F.col("total").cast("double"), 2)).alias("_sq"),
        F.max("total").alias("_top"))
    denom = F.col("total").cast("double")
    return per_period.select(
        "period", "operators", "total",
        F.when(denom != 0, F.col("_sq") / (denom * denom) * 10000).alias("hhi"),
        F.when(denom != 0, F.round(F.col("_top") * 100 / F.col("total"), 2)).cast("double").alias("top_share_pct"))


EXPENSE_CONCENTRATION_SQL = """
WITH t AS (SELECT registry_id, period, sum(amount) AS total FROM wh_expenses
           WHERE period IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL)
SELECT period, count(*) AS operators, CAST(sum(total) AS DECIMAL(25,2)) AS total,
       CASE WHEN sum(total) <> 0 THEN sum(CAST(total AS DOUBLE) ^ 2) / (CAST(sum(total) AS DOUBLE) ^ 2) * 10000 END AS hhi,
       CASE WHEN sum(total) <> 0 THEN CAST(round(max(total) * 100 / sum(total), 2) AS DOUBLE) END AS top_share_pct
FROM t GROUP BY period
"""


def operator_growth_by_category(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Growth from the first to the last period per operator category.

    Only operators present in both boundary periods count; their boundary totals are summed per
    category and compared as in the per-operator growth (decimal, half away from zero). A zero
    or null first total gives a null growth.
    """
    pairs = boundary_period_pairs(expenses).join(operators.select("registry_id", "category"),
                                                 "registry_id", "inner")
    per_cat = pairs.groupBy("category").agg(
        F.count("*").alias("operators"),
        F.sum("first_total").cast(TOTAL_TYPE).alias("first_total"),
        F.sum("last_total").cast(TOTAL_TYPE).alias("last_total"))
    growth = F.try_divide((F.col("last_total") - F.col("first_total")) * F.lit(100), F.col("first_total"))
    return per_cat.select("category", "operators", "first_total", "last_total",
                          F.when(F.col("first_total") != 0, F.round(growth, 2)).cast("double").alias("growth_pct"))


def account_drilldown(expenses: DataFrame) -> DataFrame:
    """Yearly expenses at every level of the account tree, from '' (all lines) to single accounts.

    Lines are summed up per account and operator before each account is spread over its prefixes.
    """
    sums = expenses.groupBy("year", "account", "registry_id").agg(F.sum("amount").alias("_total"), F.count("*").alias("_lines"))
    levels = F.sequence(F.lit(0), F.coalesce(F.length("account"), F.lit(0)))
    spread = sums.select("year", "registry_id", "_total", "_lines", "account", F.explode(levels).alias("level"))
    prefix = F.when(F.col("level") == 0, "").otherwise(F.substring("account", F.lit(1), F.col("level")))
    per_operator = spread.groupBy("year", prefix.alias("prefix"), "level", "registry_id").agg(
        F.sum("_total").alias("_total"), F.sum("_lines").alias("_lines"))
    return per_operator.groupBy("year", "prefix", "level").agg(
        F.sum("_total").cast(TOTAL_TYPE).alias("total"), F.sum("_lines").alias("lines"), F.count("registry_id").alias("operators"))


ACCOUNT_DRILLDOWN_SQL = """
SELECT year, left(account_text, CAST(level AS INTEGER)) AS prefix, CAST(level AS INTEGER) AS level,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total, count(*) AS lines, count(DISTINCT registry_id) AS operators
FROM (SELECT *, coalesce(account, '') AS account_text, unnest(range(0, length(coalesce(account, '')) + 1)) AS level FROM wh_expenses) e
GROUP BY 1, 2, 3
"""
