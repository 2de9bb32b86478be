"""Registry operators: id coercion, enrichment of ledger lines, tax-id audit and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import digits_valid, integer_text, operator_id, tax_id_digits
from ..functions.text import is_blank
from .ledger import _ID_SQL, CONSOLIDATED_SQL

UNKNOWN = "DESCONHECIDO"
FOUND, NOT_FOUND = "ENCONTRADO", "NAO_ENCONTRADO"
# Validation issue codes, in the order they are reported, and the label for a clean line.
INVALID_TAX_ID, NON_POSITIVE_AMOUNT, EMPTY_NAME, VALID = (
    "CNPJ_INVALIDO", "VALOR_NAO_POSITIVO", "RAZAO_SOCIAL_VAZIA", "VALIDO")

REGISTRY_COLUMNS = ["registro_ans", "cnpj", "razao_social", "nome_fantasia", "modalidade",
                    "cidade", "uf", "data_registro_ans"]

ENRICHED_COLUMNS = ["registry_id", "tax_id", "legal_name", "category", "state", "period", "year",
                    "amount", "description", "account", "match_status"]


class EmptyRegistryError(ValueError):
    """The registry has no rows, so no line could be enriched."""


def registry_key_coercion(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct operator-number text of registry and ledger with its numeric id."""
    raw = (registry.select(F.col("registro_ans").alias("raw"))
           .unionByName(lines.select(F.col("reg_ans").alias("raw")))
           .filter(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", operator_id(F.col("raw")).alias("registry_id"))


def keyed_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with their numeric id and the four attributes used for enrichment."""
    return registry.select(operator_id(F.col("registro_ans")).alias("registry_id"),
                           "cnpj", "razao_social", "modalidade", "uf")


def first_registry_rows(reg: DataFrame) -> DataFrame:
    """One registry row per id: the smallest (cnpj, razao_social, modalidade, uf), nulls last."""
    cols = ["cnpj", "razao_social", "modalidade", "uf"]
    fields = [x for c in cols for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c))]
    best = reg.groupBy("registry_id").agg(F.min(F.struct(*fields)).alias("_m"))
    return best.select("registry_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


def enrich_with_registry(consolidated: DataFrame, registry: DataFrame, first_match: bool = False) -> DataFrame:
    """Left-join lines to the registry on the numeric id; duplicate ids multiply lines.

    A null id matches nothing. With `first_match` each id keeps one registry row, so lines are
    never multiplied. The registry side is small per operator and is broadcast by the planner
    when its measured size allows; otherwise both sides shuffle on the id and adaptive execution
    splits the partition of an oversized operator.
    """
    if registry.isEmpty():
        raise EmptyRegistryError("the operator registry has no rows")
    reg = keyed_registry(registry).filter(F.col("registry_id").isNotNull())
    if first_match:
        reg = first_registry_rows(reg)
    joined = consolidated.drop("tax_id", "legal_name").join(reg, "registry_id", "left")
    return joined.select(
        "registry_id",
        F.col("cnpj").alias("tax_id"),
        F.col("razao_social").alias("legal_name"),
        F.coalesce(F.col("modalidade"), F.lit(UNKNOWN)).alias("category"),
        F.coalesce(F.col("uf"), F.lit(UNKNOWN)).alias("state"),
        "period", "year", "amount", "description", "account",
        F.when(F.col("cnpj").isNotNull(), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)).alias("match_status"))


def validation_status(tax_id_digits_col, amount, legal_name):
    """Issues joined with ';' in their fixed order, or VALIDO. A null amount raises nothing.

    Takes the tax id already reduced to its digits (see `tax_id_digits`).
    """
    issues = F.concat_ws(";",
                         F.when(~digits_valid(tax_id_digits_col), F.lit(INVALID_TAX_ID)),
                         F.when(amount <= 0, F.lit(NON_POSITIVE_AMOUNT)),
                         F.when(is_blank(legal_name), F.lit(EMPTY_NAME)))
    return F.coalesce(F.nullif(issues, F.lit("")), F.lit(VALID))


def validate_enriched_lines(enriched: DataFrame) -> DataFrame:
    """Every enriched line plus its validation status; no row is dropped.

    The tax id's digits are projected once before the check-digit arithmetic reads them.
    """
    with_digits = enriched.withColumn("_digits", tax_id_digits(F.col("tax_id")))
    status = validation_status(F.col("_digits"), F.col("amount"), F.col("legal_name"))
    return with_digits.withColumn("validation_status", status).drop("_digits")


def validation_status_counts(validated: DataFrame) -> DataFrame:
    """Lines and total amount per (match status, validation status)."""
    return validated.groupBy("match_status", "validation_status").agg(
        F.count("*").alias("lines"), F.sum("amount").cast("decimal(28,4)").alias("total"))


def tax_id_normalize(registry: DataFrame) -> DataFrame:
    """Each distinct tax id text with the integer text the warehouse stores (or null)."""
    return (registry.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
            .select("cnpj", integer_text(F.col("cnpj")).alias("tax_id")))


def tax_id_check(registry: DataFrame) -> DataFrame:
    """Each distinct tax id text, its digits and whether it is a valid CNPJ."""
    return (registry.select("cnpj").filter(F.col("cnpj").isNotNull()).distinct()
            .select("cnpj", tax_id_digits(F.col("cnpj")).alias("digits"))
            .select("cnpj", "digits", digits_valid(F.col("digits")).alias("valid")))


def duplicate_registry_ids(registry: DataFrame) -> DataFrame:
    """Ids carried by two or more registry rows, with row and distinct-variant counts."""
    rows = (registry.select(operator_id(F.col("registro_ans")).alias("registry_id"), *REGISTRY_COLUMNS)
            .filter(F.col("registry_id").isNotNull()))
    return (rows.groupBy("registry_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*REGISTRY_COLUMNS)).alias("variants"))
        .filter(F.col("n_rows") >= 2))


def unmatched_ledger_operators(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Ledger operators no registry row with a tax id resolves, with line count and total."""
    resolved = (keyed_registry(registry)
                .filter(F.col("registry_id").isNotNull() & F.col("cnpj").isNotNull())
                .select("registry_id").distinct())
    per_id = (consolidated.filter(F.col("registry_id").isNotNull()).groupBy("registry_id")
              .agg(F.count("*").alias("lines"), F.sum("amount").cast("decimal(28,4)").alias("total")))
    return per_id.join(resolved, "registry_id", "left_anti")


# Reference SQL (DuckDB, views named as the source tables).

REGISTRY_KEY_COERCION_SQL = f"""
WITH r AS (SELECT registro_ans AS raw FROM operator_registry UNION SELECT reg_ans FROM ledger_lines)
SELECT raw, {_ID_SQL.format(c='raw')} AS registry_id FROM r WHERE raw IS NOT NULL
"""

TAX_ID_NORMALIZE_SQL = """
WITH u AS (SELECT DISTINCT cnpj, trim(cnpj) AS s FROM operator_registry WHERE cnpj IS NOT NULL),
v AS (SELECT cnpj, s, ltrim(regexp_extract(s, '^[+-]?([0-9]+)', 1), '0') AS d FROM u)
SELECT cnpj, CASE WHEN NOT regexp_full_match(s, '[+-]?[0-9]+(\\.0+)?') THEN NULL
                  WHEN d = '' THEN '0'
                  ELSE (CASE WHEN s LIKE '-%' THEN '-' ELSE '' END) || d END AS tax_id
FROM v
"""


def _check_digit_sql(d: str, n: int) -> str:
    """Expected CNPJ digit n+1 as SQL, from weights ((n - i) mod 8) + 2."""
    total = " + ".join(f"CAST(substr({d}, {i}, 1) AS INTEGER) * {(n - i) % 8 + 2}" for i in range(1, n + 1))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


def _valid_sql(d: str) -> str:
    return (f"(length({d}) = 14 AND {d} <> repeat(substr({d}, 1, 1), 14) "
            f"AND CAST(substr({d}, 13, 1) AS INTEGER) = {_check_digit_sql(d, 12)} "
            f"AND CAST(substr({d}, 14, 1) AS INTEGER) = {_check_digit_sql(d, 13)})")


TAX_ID_CHECK_SQL = f"""
WITH u AS (SELECT DISTINCT cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
           FROM operator_registry WHERE cnpj IS NOT NULL)
SELECT cnpj, digits, CASE WHEN length(digits) = 14 THEN {_valid_sql('digits')} ELSE false END AS valid FROM u
"""

DUPLICATE_REGISTRY_IDS_SQL = f"""
WITH r AS (SELECT {_ID_SQL.format(c='registro_ans')} AS registry_id, * FROM operator_registry)
SELECT registry_id, count(*) AS n_rows,
       count(DISTINCT {{'a': registro_ans, 'b': cnpj, 'c': razao_social, 'd': nome_fantasia, 'e': modalidade,
                        'f': cidade, 'g': uf, 'h': data_registro_ans}}) AS variants
FROM r WHERE registry_id IS NOT NULL GROUP BY registry_id HAVING count(*) >= 2
"""

ENRICHED_SQL = f"""
WITH c AS ({CONSOLIDATED_SQL}),
r AS (SELECT {_ID_SQL.format(c='registro_ans')} AS rid, cnpj, razao_social, modalidade, uf FROM operator_registry)
SELECT c.registry_id, r.cnpj AS tax_id, r.razao_social AS legal_name,
       coalesce(r.modalidade, 'DESCONHECIDO') AS category, coalesce(r.uf, 'DESCONHECIDO') AS state,
       c.period, c.year, c.amount, c.description, c.account,
       CASE WHEN r.cnpj IS NOT NULL THEN 'ENCONTRADO' ELSE 'NAO_ENCONTRADO' END AS match_status
FROM c LEFT JOIN r ON c.registry_id = r.rid
"""

_VALID_TAX_SQL = _valid_sql("regexp_replace(tax_id, '[^0-9]', '', 'g')")

VALIDATED_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT *, coalesce(nullif(concat_ws(';',
         CASE WHEN tax_id IS NULL OR length(regexp_replace(tax_id, '[^0-9]', '', 'g')) <> 14
                   OR NOT {_VALID_TAX_SQL} THEN 'CNPJ_INVALIDO' END,
         CASE WHEN amount <= 0 THEN 'VALOR_NAO_POSITIVO' END,
         CASE WHEN legal_name IS NULL OR trim(legal_name) = '' THEN 'RAZAO_SOCIAL_VAZIA' END), ''), 'VALIDO')
       AS validation_status
FROM e
"""

VALIDATION_STATUS_COUNTS_SQL = f"""
SELECT match_status, validation_status, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,4)) AS total
FROM ({VALIDATED_SQL}) v GROUP BY 1, 2
"""

UNMATCHED_LEDGER_OPERATORS_SQL = f"""
WITH c AS ({CONSOLIDATED_SQL}),
r AS (SELECT DISTINCT {_ID_SQL.format(c='registro_ans')} AS rid FROM operator_registry WHERE cnpj IS NOT NULL)
SELECT registry_id, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,4)) AS total FROM c
WHERE registry_id IS NOT NULL AND registry_id NOT IN (SELECT rid FROM r WHERE rid IS NOT NULL)
GROUP BY registry_id
"""


def validation_issue_trend(validated: DataFrame) -> DataFrame:
    """Lines per calendar quarter and validation issue (VALIDO counts the clean lines).

    A line with several issues counts once under each; lines without a period form the null
    quarter.
    """
    issues = validated.select(F.trunc("period", "quarter").alias("quarter_start"),
                              F.explode(F.split("validation_status", ";")).alias("issue"))
    return issues.groupBy("quarter_start", "issue").agg(F.count("*").alias("lines"))


VALIDATION_ISSUE_TREND_SQL = f"""
WITH v AS (SELECT CAST(date_trunc('quarter', period) AS DATE) AS quarter_start,
                  unnest(string_split(validation_status, ';')) AS issue FROM ({VALIDATED_SQL}) x)
SELECT quarter_start, issue, count(*) AS lines FROM v GROUP BY 1, 2
"""
