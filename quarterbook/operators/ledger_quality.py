"""What the ledger staging would lose: lines it cannot read, statements that never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_period, quarter_start
from ..functions.keys import operator_id
from ..functions.money import is_plain_number, plain_number_text
from ..sources.files import stored
from .ledger import _BR_CLEAN, _ID_SQL, _PERIOD_SQL, _PLAIN_SQL, MEMBER_HEADER_MAP_SQL, PERIOD_FROM_PATH_SQL, STAGED_SQL
from .ledger import corrected_ledger, file_money_format, ledger_files, member_header_map, member_path_periods

UNUSABLE_FILE, BAD_AMOUNT, BAD_OPERATOR, BAD_PERIOD, NO_DESCRIPTION = (
    "unusable_file", "bad_amount", "bad_operator", "bad_period", "no_description")


def ledger_quarantine(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Lines that staging would drop or distort without notice: all their columns and ``issues``.

    Lines of a file that cannot be staged carry that issue alone. Otherwise a line may have text for an
    amount, no readable operator or period, or no description. Copies of a line count once.
    """
    usable = ledger_files(members).filter(F.col("has_period_column") | F.col("path_period").isNotNull())
    formats = file_money_format(lines, ["member_id"], "vl_saldo_final")
    files = stored(formats.join(usable.select("member_id", "has_period_column"), "member_id", "left"), "ledger-files")
    value = F.col("vl_saldo_final")
    found = F.filter(F.array(
        F.when(value.isNotNull() & ~F.col("_plain") & ~is_plain_number(plain_number_text(value)), BAD_AMOUNT),
        F.when(operator_id(F.col("reg_ans")).isNull(), BAD_OPERATOR),
        F.when(F.col("has_period_column") & parse_period(F.col("data")).isNull(), BAD_PERIOD),
        F.when(F.col("descricao").isNull(), NO_DESCRIPTION)), lambda issue: issue.isNotNull())
    issues = F.when(F.col("has_period_column").isNull(), F.array(F.lit(UNUSABLE_FILE))).otherwise(found)
    listed = lines.join(files, "member_id").withColumn("issues", issues).filter(F.size("issues") > 0)
    return listed.select(*lines.columns, "issues").dropDuplicates(["member_id", "line_no"])


def missing_statements(lines: DataFrame, members: DataFrame, staged: DataFrame) -> DataFrame:
    """Quarters without staged lines for operators that had filed before, with the raw lines they hold.

    Only quarters in which some operator filed are looked at, from each operator's first one on.
    ``raw_lines`` of 0 means that nothing was filed, more that staging kept none of it.
    """
    files = member_header_map(members).join(member_path_periods(members), "member_id").select(
        "member_id", F.col("period_column").isNotNull().alias("has_column"), "path_period")
    date = F.when(F.col("has_column"), parse_period(F.col("data"))).otherwise(F.col("path_period"))
    key = ["registry_id", "quarter_start"]
    filed = stored(lines.select("member_id", "reg_ans", "data").join(stored(files, "ledger-files"), "member_id").select(
        operator_id(F.col("reg_ans")).alias("registry_id"), quarter_start(date).alias("quarter_start")).filter(
            F.col("registry_id").isNotNull() & F.col("quarter_start").isNotNull()).groupBy(*key).agg(F.count("*").alias("raw_lines")), "filed")
    quarters = filed.agg(F.sort_array(F.collect_set("quarter_start"))).scalar()  # one date per quarter
    first = filed.groupBy("registry_id").agg(F.min("quarter_start").alias("first")).withColumn("quarters", quarters)
    expected = first.select("registry_id", F.explode(F.filter("quarters", lambda q: q >= F.col("first"))).alias("quarter_start"))
    kept = staged.select("registry_id", quarter_start(parse_period(F.col("period"))).alias("quarter_start")).distinct()
    return expected.join(kept, key, "left_anti").join(filed, key, "left").select(*key, F.coalesce("raw_lines", F.lit(0)).alias("raw_lines"))


def expense_revenue_ratio(leaf_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Expenses as a percentage of revenue per operator and quarter, with late corrections applied.

    ``leaf_lines`` are staged lines of every description. Accounts under 3 are revenue, under 4 expenses.
    """
    side = F.substring("account", 1, 1)
    lines = corrected_ledger(leaf_lines, members).filter(
        F.col("registry_id").isNotNull() & F.col("period").isNotNull() & side.isin("3", "4"))
    sums = lines.groupBy("registry_id", quarter_start(F.col("period")).alias("quarter_start")).agg(
        *(F.coalesce(F.sum(F.when(side == digit, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias(name)
          for digit, name in (("3", "revenue"), ("4", "expense"))))
    ratio = F.try_divide(F.lit(100) * F.col("expense").cast("double"), F.col("revenue").cast("double"))
    return sums.withColumn("ratio", ratio)


# Reference SQL (DuckDB, views named as the source tables).

_FILES_SQL = f"""
SELECT m.member_id, h.period_column IS NOT NULL AS has_column, pp.path_period,
       h.usable AND regexp_matches(lower(m.member_name), '\\.(csv|txt)$')
       AND (h.period_column IS NOT NULL OR pp.path_period IS NOT NULL) AS stageable
FROM ledger_members m JOIN ({MEMBER_HEADER_MAP_SQL}) h USING (member_id) JOIN ({PERIOD_FROM_PATH_SQL}) pp USING (member_id)
"""

LEDGER_QUARANTINE_SQL = f"""
WITH f AS ({_PLAIN_SQL}), files AS ({_FILES_SQL}),
i AS (SELECT DISTINCT member_id, line_no,
             CASE WHEN NOT coalesce(stageable, false) THEN ['{UNUSABLE_FILE}'] ELSE list_filter([
               CASE WHEN NOT plain AND vl_saldo_final IS NOT NULL
                         AND NOT regexp_full_match({_BR_CLEAN}, '-?[0-9]+(\\.[0-9]+)?') THEN '{BAD_AMOUNT}' END,
               CASE WHEN ({_ID_SQL.format(c='reg_ans')}) IS NULL THEN '{BAD_OPERATOR}' END,
               CASE WHEN has_column AND {_PERIOD_SQL.format(c='data')} IS NULL THEN '{BAD_PERIOD}' END,
               CASE WHEN descricao IS NULL THEN '{NO_DESCRIPTION}' END], lambda x: x IS NOT NULL) END AS issues
      FROM ledger_lines JOIN f USING (member_id) LEFT JOIN files USING (member_id))
SELECT * FROM i WHERE len(issues) > 0
"""

MISSING_STATEMENTS_SQL = f"""
WITH files AS ({_FILES_SQL}),
d AS (SELECT {_ID_SQL.format(c='reg_ans')} AS registry_id,
             CAST(date_trunc('quarter', CASE WHEN has_column THEN {_PERIOD_SQL.format(c='data')} ELSE path_period END) AS DATE) AS quarter_start
      FROM ledger_lines JOIN files USING (member_id)),
r AS (SELECT registry_id, quarter_start, count(*) AS n FROM d WHERE registry_id IS NOT NULL AND quarter_start IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT registry_id, CAST(date_trunc('quarter', {_PERIOD_SQL.format(c='period')}) AS DATE) AS quarter_start FROM ({STAGED_SQL}) x),
o AS (SELECT registry_id, min(quarter_start) AS first FROM r GROUP BY 1)
SELECT o.registry_id, q.quarter_start, coalesce(r.n, 0) AS raw_lines
FROM o JOIN (SELECT DISTINCT quarter_start FROM r) q ON q.quarter_start >= o.first
LEFT JOIN r ON r.registry_id = o.registry_id AND r.quarter_start = q.quarter_start
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.registry_id = o.registry_id AND s.quarter_start = q.quarter_start)
"""
