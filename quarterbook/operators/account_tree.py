"""The tree of account codes: its labels, and whether subtotals agree with their leaves."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.keys import operator_id
from ..functions.money import ledger_amount
from ..functions.text import strip_ws
from ..sources.files import stored
from .ledger import _AMOUNT_SQL, _ID_SQL, _PLAIN_SQL, code_ancestry, file_money_format

BALANCE_TYPE = "decimal(28,4)"


def subtotal_check(lines: DataFrame) -> DataFrame:
    """Every subtotal of an operator's statement next to the sum of the leaf accounts below it.

    A subtotal is an account that others of the same operator and file extend. In order, an account's
    extensions follow it at once, so a look at the next account tells leaves from subtotals. Distinct
    rows are dealt out once, by operator and file, and stay there: a chart of accounts bounds such a
    statement. Repeated rows of a file count once.
    """
    keys = ["member_id", "registry_id"]
    formats = stored(file_money_format(lines, ["member_id"], "vl_saldo_final"), "money-formats")
    rows = lines.join(formats, "member_id").select(
        "member_id", operator_id(F.col("reg_ans")).alias("registry_id"), strip_ws(F.col("cd_conta_contabil")).alias("account"),
        "descricao", "data", ledger_amount(F.col("vl_saldo_final"), F.col("_plain")).alias("amount"))
    listed = rows.filter(F.col("registry_id").isNotNull() & (F.col("account") != "")).distinct()
    balances = listed.select(*keys, "account", "amount").repartition(*keys).groupBy(*keys, "account").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(BALANCE_TYPE).alias("balance"))

    following = F.lead("account").over(Window.partitionBy(*keys).orderBy("account"))
    extended = balances.withColumn("extended", F.coalesce(F.startswith(following, F.col("account")), F.lit(False)))
    # a leaf counts for all its prefixes, and every account stands for itself
    size = F.length("account")
    sizes = F.when(F.col("extended"), F.array(size)).otherwise(F.sequence(F.lit(1), size))
    climbed = extended.select(*keys, "account", "balance", "extended", F.explode(sizes).alias("_n")).groupBy(
        *keys, F.expr("substring(account, 1, _n)").alias("account")).agg(
        F.max(F.when(F.col("extended"), F.col("balance"))).alias("reported"),
        F.sum(F.when(~F.col("extended"), F.col("balance"))).cast(BALANCE_TYPE).alias("leaf_sum"))
    return climbed.filter(F.col("reported").isNotNull()).select(
        *keys, "account", "reported", "leaf_sum", (F.col("reported") - F.col("leaf_sum")).cast(BALANCE_TYPE).alias("difference"))


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in composed Unicode (NFC)."""
    return pa.array([None if text is None else unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def account_label(description: Column) -> Column:
    """A description in one form: single spaces, upper case, composed Unicode; null when blank."""
    spaced = F.regexp_replace(strip_ws(description), r"(?U)\s+", " ")
    return composed(F.upper(F.nullif(spaced, F.lit(""))))


def account_dimension(lines: DataFrame) -> DataFrame:
    """One row per account code of any file: its most frequent label, its parent and its number of labels.

    Labels that differ in case, spacing or Unicode form are one; of equally frequent ones the smallest
    counts. The parent is the longest other code that the account starts with.
    """
    once = lines.select("member_id", "line_no", "cd_conta_contabil", "descricao").dropDuplicates(["member_id", "line_no"])
    counted = once.groupBy(strip_ws(F.col("cd_conta_contabil")).alias("account"), "descricao").agg(
        F.count("*").alias("lines")).filter(F.col("account") != "")
    labels = stored(counted.withColumn("label", account_label(F.col("descricao"))).groupBy("account", "label").agg(
        F.sum("lines").alias("lines")), "account-labels")
    named = labels.groupBy("account").agg(
        F.min(F.when(F.col("label").isNotNull(), F.struct(-F.col("lines"), "label"))).getField("label").alias("description"),
        F.count("label").alias("labels"))
    parents = code_ancestry(labels.select("account").distinct(), []).select("account", "parent")
    return named.join(parents, "account").select("account", "description", "parent", "labels")


# Reference SQL (DuckDB, views named as the source tables).

SUBTOTAL_CHECK_SQL = f"""
WITH f AS ({_PLAIN_SQL}),
l AS (SELECT DISTINCT member_id, {_ID_SQL.format(c='reg_ans')} AS registry_id, trim(cd_conta_contabil) AS account, descricao, data,
             {_AMOUNT_SQL} AS amount FROM ledger_lines JOIN f USING (member_id)),
b AS (SELECT member_id, registry_id, account, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS balance FROM l
      WHERE registry_id IS NOT NULL AND account <> '' GROUP BY ALL),
p AS (SELECT s.member_id, s.registry_id, s.account, s.balance, x.balance AS below,
             EXISTS (SELECT 1 FROM b y WHERE y.member_id = x.member_id AND y.registry_id = x.registry_id
                     AND length(y.account) > length(x.account) AND starts_with(y.account, x.account)) AS inner_node
      FROM b s JOIN b x ON x.member_id = s.member_id AND x.registry_id = s.registry_id
                       AND length(x.account) > length(s.account) AND starts_with(x.account, s.account))
SELECT member_id, registry_id, account, balance AS reported, CAST(sum(below) AS DECIMAL(28,4)) AS leaf_sum,
       CAST(balance - sum(below) AS DECIMAL(28,4)) AS difference
FROM p WHERE NOT inner_node GROUP BY member_id, registry_id, account, balance
"""

ACCOUNT_DIMENSION_SQL = """
WITH l AS (SELECT DISTINCT member_id, line_no, trim(cd_conta_contabil) AS account,
                  nullif(nfc_normalize(upper(trim(regexp_replace(descricao, '\\s+', ' ', 'g')))), '') AS label FROM ledger_lines),
n AS (SELECT account, label, count(*) AS lines FROM l WHERE account <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY label IS NULL, lines DESC, label) AS place FROM n)
SELECT a.account, a.label AS description,
       (SELECT max_by(b.account, length(b.account)) FROM r b WHERE b.place = 1 AND length(b.account) < length(a.account)
        AND starts_with(a.account, b.account)) AS parent,
       (SELECT count(b.label) FROM n b WHERE b.account = a.account) AS labels
FROM r a WHERE a.place = 1
"""
