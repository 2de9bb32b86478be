"""Ledger operators: from raw statement lines to staged and consolidated expense lines.

A ledger file (a member of a quarterly archive) is identified by one or more key columns,
``member_id`` for the line table, or an archive and the place in it for lines read straight from
ZIP archives. File-scoped rules (leaf accounts, the money format test, the period source) are
computed as small per-file tables and joined back on the file key, never as windows over
a whole file, so one very large file is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_period, period_from_path
from ..functions.keys import operator_id
from ..functions.money import AMOUNT_TYPE, is_plain_number, ledger_amount
from ..functions.text import (EXPENSE_KEYWORDS, has_table_extension, names_expense,
                              normalize_header_field, strip_ws)
from ..sources.files import stored

# Header names of the ledger columns, as found after normalisation.
PERIOD_HEADERS = ("DATA", "DT_FIM_EXERCICIO")
REQUIRED_HEADERS = ("REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL")

STAGED_COLUMNS = ["registry_id", "account", "description", "amount", "period"]


def header_fields(header_line):
    """Split a raw header on ';', or on ',' when ';' gives one field; normalise each name."""
    by_semicolon = F.split(header_line, ";")
    raw = F.when(F.size(by_semicolon) > 1, by_semicolon).otherwise(F.split(header_line, ","))
    return F.transform(raw, normalize_header_field)


def header_map_columns(fields):
    """(period_column, usable) for an array of normalised header names."""
    period_col = F.get(F.filter(fields, lambda f: f.isin(*PERIOD_HEADERS)), 0)
    usable = F.lit(True)
    for name in REQUIRED_HEADERS:
        usable = usable & F.array_contains(fields, name)
    return period_col, usable


def member_header_map(members: DataFrame) -> DataFrame:
    """Per member with a header: normalised fields, its period column and whether it is usable."""
    with_fields = (members.filter(F.col("header_line").isNotNull())
                   .select("member_id", header_fields(F.col("header_line")).alias("fields")))
    period_col, usable = header_map_columns(F.col("fields"))
    return with_fields.select("member_id", "fields", period_col.alias("period_column"),
                              F.coalesce(usable, F.lit(False)).alias("usable"))


def member_path_periods(members: DataFrame) -> DataFrame:
    """Per member: the reporting date its archive's directories imply (or null)."""
    return members.select("member_id", period_from_path(F.col("archive_path")).alias("path_period"))


def file_codes(lines: DataFrame, keys: list[str], account: str = "account_raw",
               keep_empty: bool = False) -> DataFrame:
    """Distinct trimmed account codes per file; null and empty codes only with `keep_empty`.

    Keeping them lets a caller avoid a filter that the optimizer would push below the
    deduplication, where the trim would run again on every line.
    """
    code = strip_ws(F.col(account))
    codes = lines.select(*keys, code.alias("account")).distinct()
    if not keep_empty:
        codes = codes.filter(F.col("account").isNotNull() & (F.col("account") != ""))
    return codes


def proper_prefixes(codes: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Every (file, code, proper prefix of the code) triple, with ``more`` columns of the code.

    A code of length L has L - 1 proper prefixes; the expansion is linear in the code set and
    replaces a quadratic prefix test with equi-joins on (file, prefix). Codes shorter than two
    characters (empty and null included) explode to nothing, without a filter.
    """
    lengths = F.when(F.length("account") > 1, F.sequence(F.lit(1), F.length("account") - 1))
    return (codes.select(*keys, "account", *more, F.explode(lengths).alias("_n"))
            .select(*keys, "account", *more, F.expr("substring(account, 1, _n)").alias("prefix")))


def parent_codes(codes: DataFrame, keys: list[str]) -> DataFrame:
    """Codes of a file that are a proper prefix of another of its codes.

    The table is written and read back: the planner then knows its real size, which an estimate
    through the prefix expansion misses, and joins against it are planned for that size.
    """
    prefixes = proper_prefixes(codes, keys).select(*keys, F.col("prefix").alias("account")).distinct()
    return stored(prefixes.join(codes, [*keys, "account"], "left_semi"), "parent-codes")


def leaf_codes(codes: DataFrame, keys: list[str]) -> DataFrame:
    """Codes of a file that no other code of the file extends."""
    return codes.join(parent_codes(codes, keys), [*keys, "account"], "left_anti")


def leaf_accounts(lines: DataFrame) -> DataFrame:
    """Per member, account codes that are not a proper prefix of another code of the member."""
    src = lines.select("member_id", F.col("cd_conta_contabil").alias("account_raw"))
    return leaf_codes(file_codes(src, ["member_id"]), ["member_id"])


def code_ancestry(codes: DataFrame, keys: list[str]) -> DataFrame:
    """Per file and code: its nearest ancestor code in the file and its depth in the file's tree.

    The present proper prefixes of a code form a chain (each is a prefix of the next), so the
    parent is the longest one and the depth is how many there are; no recursion is needed.
    """
    pre = proper_prefixes(codes, keys)
    present = pre.join(codes.select(*keys, F.col("account").alias("prefix")), [*keys, "prefix"], "left_semi")
    chains = present.groupBy(*keys, "account").agg(
        F.max_by("prefix", F.length("prefix")).alias("parent"),
        F.count("*").cast("int").alias("depth")).hint("shuffle_hash")
    return (codes.join(chains, [*keys, "account"], "left")
            .select(*keys, "account", "parent", F.coalesce("depth", F.lit(0)).alias("depth")))


def account_ancestry(lines: DataFrame) -> DataFrame:
    src = lines.select("member_id", F.col("cd_conta_contabil").alias("account_raw"))
    return code_ancestry(file_codes(src, ["member_id"]), ["member_id"])


def expense_filter(lines: DataFrame, keywords=EXPENSE_KEYWORDS) -> DataFrame:
    """Lines whose description names an expense keyword in any case."""
    return (lines.filter(names_expense(F.col("descricao"), keywords))
            .select("member_id", "line_no", "descricao"))


def file_money_format(lines: DataFrame, keys: list[str], value: str = "vl") -> DataFrame:
    """Per file: whether every non-null balance is a plain number (then numbers pass as written).

    Lines are joined to this small table, so callers write it first: known to be small, it is
    broadcast, and the lines are not shuffled for it.
    """
    return lines.groupBy(*keys).agg(F.bool_and(is_plain_number(F.col(value))).alias("_plain"))


def amount_normalize(lines: DataFrame) -> DataFrame:
    """Every line's closing balance read as money by its member's format."""
    src = lines.select("member_id", "line_no", "vl_saldo_final")
    fmt = stored(file_money_format(src, ["member_id"], "vl_saldo_final"), "money-formats")
    return (src.join(fmt, "member_id", "left")
            .select("member_id", "line_no", "vl_saldo_final",
                    ledger_amount(F.col("vl_saldo_final"), F.col("_plain")).alias("amount")))


def period_normalize(lines: DataFrame) -> DataFrame:
    """Each distinct non-null period text with its parsed date and year."""
    texts = lines.select("data").filter(F.col("data").isNotNull()).distinct()
    period = parse_period(F.col("data"))
    return texts.select("data", period.alias("period"), F.year(period).alias("year"))


def stage_lines(lines: DataFrame, files: DataFrame, keys: list[str],
                keywords: tuple[str, ...] | None = EXPENSE_KEYWORDS) -> DataFrame:
    """Staged leaf-level expense lines, by the per-file ledger rules; all leaf lines without ``keywords``.

    ``lines`` has the file keys plus line_no, data, reg_ans, account_raw, descricao and vl;
    ``files`` lists the usable files with has_period_column and path_period. Parent accounts
    and the money format are decided over all lines of a file; the keyword filter runs before
    the joins so only expense lines are shuffled. Repeated lines stay repeated.
    """
    parents = parent_codes(file_codes(lines, keys, keep_empty=True), keys)
    fmt = file_money_format(lines, keys)
    period_ok = F.col("has_period_column") | F.col("path_period").isNotNull()
    info = stored(files.filter(period_ok).join(fmt, keys, "left"), "ledger-files")
    kept = ((lines if keywords is None else lines.filter(names_expense(F.col("descricao"), keywords)))
            .join(info, keys, "inner")
            .withColumn("account", strip_ws(F.col("account_raw")))
            .join(parents, [*keys, "account"], "left_anti"))
    period = F.when(F.col("has_period_column"), F.col("data")).otherwise(
        F.date_format(F.col("path_period"), "yyyy-MM-dd"))
    return kept.select(*keys, "line_no",
                       operator_id(F.col("reg_ans")).alias("registry_id"),
                       "account",
                       F.col("descricao").alias("description"),
                       ledger_amount(F.col("vl"), F.coalesce(F.col("_plain"), F.lit(True))).alias("amount"),
                       period.alias("period"))


def ledger_files(members: DataFrame) -> DataFrame:
    """Usable ledger files of the member table, with their period source."""
    headers = member_header_map(members).filter(F.col("usable"))
    named = members.filter(has_table_extension(F.col("member_name")))
    return (named.join(headers, "member_id", "inner")
            .select("member_id", "archive_path",
                    F.col("period_column").isNotNull().alias("has_period_column"),
                    period_from_path(F.col("archive_path")).alias("path_period")))


def line_table(lines: DataFrame) -> DataFrame:
    """The raw line table under the column names `stage_lines` expects."""
    return lines.select("member_id", "line_no", "data", "reg_ans",
                        F.col("cd_conta_contabil").alias("account_raw"), "descricao",
                        F.col("vl_saldo_final").alias("vl"))


def lines_of_members(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The lines of the given members (a micro-batch, or the files of new archives)."""
    return lines.join(members.select("member_id").distinct(), "member_id", "left_semi")


def process_ledger_files(members: DataFrame, lines: DataFrame,
                         keywords: tuple[str, ...] | None = EXPENSE_KEYWORDS) -> DataFrame:
    """Staged expense lines of every usable ledger file (member_id and line_no kept)."""
    return stage_lines(line_table(lines), ledger_files(members), ["member_id"], keywords)


def distinct_lines(staged: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Staged lines without zero amounts (null and negative stay), each once over the five staged columns."""
    kept = staged if keep_zero else staged.filter(~F.col("amount").eqNullSafe(F.lit(0).cast(AMOUNT_TYPE)))
    return kept.select(*STAGED_COLUMNS).distinct()


def parsed_lines(distinct: DataFrame, snap_to_quarter: bool = False) -> DataFrame:
    """Lines with the period parsed to a date and its year, ready for the registry's columns."""
    period = parse_period(F.col("period"))
    if snap_to_quarter:
        period = F.trunc(period, "quarter")
    return distinct.select("registry_id",
                           F.lit(None).cast("string").alias("tax_id"),
                           F.lit(None).cast("string").alias("legal_name"),
                           period.alias("period"), F.year(period).alias("year"),
                           "amount", "description", "account")


def consolidate_statements(staged: DataFrame, keep_zero: bool = False,
                           snap_to_quarter: bool = False) -> DataFrame:
    """Distinct non-zero staged lines with the period parsed to a date and its year.

    Zero amounts go first (`keep_zero` keeps them), then exact duplicates, ignoring which file a line
    came from. Dates stay as written unless `snap_to_quarter` moves them to the first day of their quarter.
    """
    return parsed_lines(distinct_lines(staged, keep_zero), snap_to_quarter)


def restatement_conflicts(staged: DataFrame) -> DataFrame:
    """(operator, period, account) keys restated with different amounts in different files."""
    keyed = (staged.select("member_id", "registry_id", "account", "amount",
                           parse_period(F.col("period")).alias("period"))
             .filter(F.col("registry_id").isNotNull() & F.col("period").isNotNull()
                     & F.col("account").isNotNull()))
    # Minimum and maximum tell cheaply which few keys need exact counts.
    key = ["registry_id", "period", "account"]
    differing = keyed.groupBy(*key).agg(
        (F.min("member_id") != F.max("member_id")).alias("_files"), (F.min("amount") != F.max("amount")).alias("_amounts")
    ).filter(F.col("_files") & F.col("_amounts")).select(*key)
    return keyed.join(differing, key, "left_semi").groupBy(*key).agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct("amount").alias("amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def corrected_ledger(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Consolidated lines with late corrections applied, so that a restated account counts once.

    Per operator, quarter and account only the lines of the file received last stay (on ties the
    larger member_id); a correction to zero removes the account. Lines without an operator, a period
    or an account neither replace others nor are replaced.
    """
    received = members.groupBy("member_id").agg(F.min("received_at").alias("received_at"))
    placed = staged.withColumn("quarter_start", F.trunc(parse_period(F.col("period")), "quarter"))
    key = ["registry_id", "quarter_start", "account"]
    listed = placed.filter(F.col("registry_id").isNotNull() & F.col("quarter_start").isNotNull() & (F.col("account") != ""))
    last = listed.select(*key, "member_id").distinct().join(received, "member_id", "left").groupBy(*key).agg(
        F.max(F.struct("received_at", "member_id")).alias("last"))
    current = placed.join(last, key, "left").filter(F.col("last").isNull() | (F.col("last.member_id") == F.col("member_id")))
    return consolidate_statements(current).select("registry_id", "period", "year", "account", "description", "amount")


RESTATED_TYPE = "decimal(28,4)"


def restated_amount_delta(staged: DataFrame, members: DataFrame) -> DataFrame:
    """Net change that correction files make to each operator's first filed quarter total.

    Per account of an operator and quarter, the first and the last received file that lists it
    count; rows repeated within a total count once, and lines without an account belong to both.
    """
    period = parse_period(F.col("period"))
    received = members.groupBy("member_id").agg(F.min("received_at").alias("received_at"))
    quarter = ["registry_id", "quarter_start"]
    rows = (staged.filter(F.col("registry_id").isNotNull() & period.isNotNull())
            .select("registry_id", F.trunc(period, "quarter").alias("quarter_start"), "account", "description",
                    "amount", "period", "member_id")
            .distinct().join(received, "member_id", "left"))
    order = F.struct("received_at", "member_id")
    named = F.coalesce(F.col("account"), F.lit("")) != ""
    accounts = rows.filter(named).groupBy(*quarter, "account").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    placed = rows.join(accounts, [*quarter, "account"], "left").select(
        *quarter, "account", "description", "amount", "period", named.alias("named"),
        (~named | (F.col("first.member_id") == F.col("member_id"))).alias("in_first"),
        (~named | (F.col("last.member_id") == F.col("member_id"))).alias("in_last"),
        (named & (F.col("first.member_id") != F.col("last.member_id"))).alias("restated"))
    once = placed.groupBy(*quarter, "account", "description", "amount", "period").agg(
        *(F.bool_or(c).alias(c) for c in ("in_first", "in_last", "restated")))
    per_account = once.groupBy(*quarter, "account").agg(
        *(F.sum(F.when(F.col(c), F.col("amount"))).alias(c) for c in ("in_first", "in_last")), F.bool_or("restated").alias("restated"))
    totals = per_account.groupBy(*quarter).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(RESTATED_TYPE).alias(name)
          for c, name in (("in_first", "first_total"), ("in_last", "restated_total"))),
        F.count_if("restated").alias("restated_accounts"))
    return totals.select(*quarter, "first_total", "restated_total",
                         (F.col("restated_total") - F.col("first_total")).cast(RESTATED_TYPE).alias("delta"), "restated_accounts")


# Reference SQL (DuckDB, views named as the source tables). The prefix tests are written as
# brute-force correlated subqueries, independent of the prefix expansion used above.

MEMBER_HEADER_MAP_SQL = """
WITH m AS (
  SELECT member_id, CASE WHEN len(string_split(header_line, ';')) > 1 THEN string_split(header_line, ';')
                         ELSE string_split(header_line, ',') END AS raw
  FROM ledger_members WHERE header_line IS NOT NULL),
f AS (SELECT member_id, list_transform(raw, lambda x: upper(trim(replace(x, '"', '')))) AS fields FROM m)
SELECT member_id, fields,
       list_filter(fields, lambda x: x IN ('DATA', 'DT_FIM_EXERCICIO'))[1] AS period_column,
       list_contains(fields, 'REG_ANS') AND list_contains(fields, 'CD_CONTA_CONTABIL')
       AND list_contains(fields, 'DESCRICAO') AND list_contains(fields, 'VL_SALDO_FINAL') AS usable
FROM f
"""

PERIOD_FROM_PATH_SQL = """
WITH d AS (SELECT member_id, string_split(archive_path, '/') AS parts FROM ledger_members),
e AS (SELECT member_id, parts[1:len(parts) - 1] AS dirs FROM d),
g AS (SELECT member_id, dirs,
             coalesce(list_position(list_transform(dirs, lambda x: regexp_full_match(x, '[0-9]{4}')), true), 0) AS yp
      FROM e)
SELECT member_id,
       CASE WHEN yp = 0 OR yp >= len(dirs) THEN NULL
            WHEN dirs[yp + 1] = 'Q1' THEN make_date(CAST(dirs[yp] AS INTEGER), 3, 31)
            WHEN dirs[yp + 1] = 'Q2' THEN make_date(CAST(dirs[yp] AS INTEGER), 6, 30)
            WHEN dirs[yp + 1] = 'Q3' THEN make_date(CAST(dirs[yp] AS INTEGER), 9, 30)
            WHEN dirs[yp + 1] = 'Q4' THEN make_date(CAST(dirs[yp] AS INTEGER), 12, 31)
            ELSE make_date(CAST(dirs[yp] AS INTEGER), 1, 1) END AS path_period
FROM g
"""

_CODES_SQL = """
SELECT DISTINCT member_id, trim(cd_conta_contabil) AS account FROM ledger_lines
WHERE cd_conta_contabil IS NOT NULL AND trim(cd_conta_contabil) <> ''
"""

LEAF_ACCOUNTS_SQL = f"""
WITH c AS ({_CODES_SQL})
SELECT member_id, account FROM c
WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.member_id = c.member_id
                  AND length(d.account) > length(c.account) AND starts_with(d.account, c.account))
"""

ACCOUNT_ANCESTRY_SQL = f"""
WITH c AS ({_CODES_SQL}),
p AS (SELECT c.member_id, c.account, d.account AS anc FROM c JOIN c d
      ON d.member_id = c.member_id AND length(d.account) < length(c.account) AND starts_with(c.account, d.account))
SELECT c.member_id, c.account, max_by(p.anc, length(p.anc)) AS parent, CAST(count(p.anc) AS INTEGER) AS depth
FROM c LEFT JOIN p ON p.member_id = c.member_id AND p.account = c.account
GROUP BY c.member_id, c.account
"""

EXPENSE_FILTER_SQL = """
SELECT member_id, line_no, descricao FROM ledger_lines
WHERE regexp_matches(descricao, '(?i)(EVENTO|SINISTRO|DESPESA|PROVIS)')
"""

_BR_CLEAN = "replace(replace(trim(replace(vl_saldo_final, 'R$', '')), '.', ''), ',', '.')"

_AMOUNT_SQL = f"""
CASE WHEN vl_saldo_final IS NULL THEN NULL
     WHEN plain THEN CAST(vl_saldo_final AS DECIMAL(18,4))
     WHEN regexp_full_match({_BR_CLEAN}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({_BR_CLEAN} AS DECIMAL(18,4))
     ELSE CAST(0 AS DECIMAL(18,4)) END
"""

_PLAIN_SQL = """
SELECT member_id, bool_and(vl_saldo_final IS NULL OR regexp_full_match(vl_saldo_final, '-?[0-9]+(\\.[0-9]+)?')) AS plain
FROM ledger_lines GROUP BY member_id
"""

AMOUNT_NORMALIZE_SQL = f"""
WITH f AS ({_PLAIN_SQL})
SELECT member_id, line_no, vl_saldo_final, {_AMOUNT_SQL} AS amount
FROM ledger_lines JOIN f USING (member_id)
"""

_PERIOD_SQL = """coalesce(CAST(try_strptime({c}, '%Y-%m-%d') AS DATE),
         CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE),
         CAST(try_strptime({c}, '%d/%m/%Y') AS DATE))"""

PERIOD_NORMALIZE_SQL = f"""
WITH t AS (SELECT DISTINCT data FROM ledger_lines WHERE data IS NOT NULL)
SELECT data, {_PERIOD_SQL.format(c='data')} AS period, year({_PERIOD_SQL.format(c='data')}) AS year FROM t
"""

_ID_SQL = """CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.0+)?')
     THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT) END"""

STAGED_SQL = f"""
WITH h AS ({MEMBER_HEADER_MAP_SQL}),
pp AS ({PERIOD_FROM_PATH_SQL}),
files AS (
  SELECT m.member_id, h.period_column IS NOT NULL AS has_period_column, pp.path_period
  FROM ledger_members m JOIN h USING (member_id) JOIN pp USING (member_id)
  WHERE h.usable AND regexp_matches(lower(m.member_name), '\\.(csv|txt)$')
    AND (h.period_column IS NOT NULL OR pp.path_period IS NOT NULL)),
c AS ({_CODES_SQL}),
parents AS (SELECT DISTINCT c.member_id, c.account FROM c JOIN c d ON d.member_id = c.member_id
            AND length(d.account) > length(c.account) AND starts_with(d.account, c.account)),
f AS ({_PLAIN_SQL}),
l AS (SELECT *, trim(cd_conta_contabil) AS account FROM ledger_lines
      WHERE regexp_matches(descricao, '(?i)(EVENTO|SINISTRO|DESPESA|PROVIS)'))
SELECT l.member_id, l.line_no, {_ID_SQL.format(c='l.reg_ans')} AS registry_id, l.account,
       l.descricao AS description, {_AMOUNT_SQL} AS amount,
       CASE WHEN files.has_period_column THEN l.data ELSE strftime(files.path_period, '%Y-%m-%d') END AS period
FROM l JOIN files USING (member_id) JOIN f USING (member_id)
WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.member_id = l.member_id AND p.account = l.account)
"""

CONSOLIDATED_SQL = f"""
WITH s AS (SELECT DISTINCT registry_id, account, description, amount, period FROM ({STAGED_SQL}) x
           WHERE amount IS NULL OR amount <> 0)
SELECT registry_id, CAST(NULL AS VARCHAR) AS tax_id, CAST(NULL AS VARCHAR) AS legal_name,
       {_PERIOD_SQL.format(c='period')} AS period, year({_PERIOD_SQL.format(c='period')}) AS year,
       amount, description, account
FROM s
"""

RESTATEMENT_CONFLICTS_SQL = f"""
WITH s AS (SELECT member_id, registry_id, account, amount, {_PERIOD_SQL.format(c='period')} AS period
           FROM ({STAGED_SQL}) x)
SELECT registry_id, period, account, count(DISTINCT member_id) AS members,
       count(DISTINCT amount) AS amounts, min(amount) AS min_amount, max(amount) AS max_amount
FROM s WHERE registry_id IS NOT NULL AND period IS NOT NULL AND account IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT member_id) >= 2 AND count(DISTINCT amount) >= 2
"""
