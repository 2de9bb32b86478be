"""Hand-worked statements: subtotals, revenue ratios and deviations of equal amounts. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

from quarterbook.operators import account_tree, fact_analytics, ledger, ledger_quality, moments

LINES = ("member_id long, line_no int, data string, reg_ans string, cd_conta_contabil string, descricao string, "
         "vl_saldo_inicial string, vl_saldo_final string")
MEMBERS = "member_id long, archive_path string, member_name string, header_line string, byte_size long, received_at timestamp"
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"


def statement(spark, *rows):
    """Lines (member, operator, account, description, balance) of the first quarter of 2024."""
    return spark.createDataFrame([(m, k, "2024-01-01", op, account, text, None, value)
                                  for k, (m, op, account, text, value) in enumerate(rows, 2)], LINES)


def test_subtotals_equal_the_leaves_below_them(spark):
    lines = statement(
        spark, (1, "7", "4", "Total", "60.00"), (1, "07", "41", "Part", "31"), (1, "7", "411", "a", "10"), (1, "7", "412", "b", "20"),
        (1, "7", "412", "b", "20"), (1, "7", " 42 ", "c", "30"), (1, "8", "4", "alone", "5"), (1, None, "411", "no operator", "9"),
        (2, "7", "4", "another file", "1"))
    got = {(r.member_id, r.registry_id, r.account): (r.reported, r.leaf_sum, r.difference) for r in account_tree.subtotal_check(lines).collect()}
    assert got == {(1, 7, "4"): (D(60), D(60), D(0)), (1, 7, "41"): (D(31), D(30), D(1))}


def test_subtotals_deal_out_statements_once(spark):
    lines = statement(spark, (1, "7", "4", "a", "5"), (1, "7", "411", "b", "2"), (1, "7", "412", "c", "3"), (1, "7", "42", "d", "1"))
    found = account_tree.subtotal_check(lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Join") == 1  # distinct rows, then statements; money formats
    assert [(r.account, r.reported, r.leaf_sum, r.difference) for r in found.collect()] == [("4", 5, 6, -1)]


def test_account_labels_ignore_case_spacing_and_unicode_form(spark):
    lines = statement(spark, (1, "7", "4", "Provisão  A", "1"), (1, "7", "4", " PROVISÃO A", "1"), (1, "7", "4", "b", "1"),
                      (1, "7", "4", "b", "1"), (1, "7", "411", None, "1"), (1, "7", "41", " ", "1"), (1, "7", "", "x", "1"))
    got = sorted((r.account, r.description, r.parent, r.labels) for r in account_tree.account_dimension(lines).collect())
    assert got == [("4", "B", None, 2), ("41", None, "4", 0), ("411", None, "41", 0)]


def test_ratio_takes_the_latest_value_of_each_account(spark):
    members = spark.createDataFrame([(1, "2024/Q1/a.zip", "a.csv", HEADER, 1, dt.datetime(2024, 5, 1)),
                                     (2, "2024/Q2/b.zip", "b.csv", HEADER, 1, dt.datetime(2024, 8, 1))], MEMBERS)
    lines = statement(spark, (1, "7", "311", "Receita", "100"), (1, "7", "411", None, "40"), (1, "7", "3", "Receita", "100"),
                      (2, "7", "411", "Despesa", "50"), (1, "8", "411", "Despesa", "5"), (1, "7", "111", "Ativo", "9"))
    leaves = ledger.process_ledger_files(members, lines, keywords=None)
    got = {r.registry_id: (r.revenue, r.expense, r.ratio) for r in ledger_quality.expense_revenue_ratio(leaves, members).collect()}
    assert got == {7: (D(100), D(50), 50.0), 8: (D(0), D(5), None)}


def test_equal_amounts_of_several_operators_have_no_deviation(spark):
    amount = D("98765432.17")
    facts = spark.createDataFrame([(k % 2, amount) for k in range(11)] + [(2, None)], "registry_id long, amount decimal(15,2)")
    operators = spark.createDataFrame([(k, "Alfa", "SP") for k in range(3)], "registry_id long, legal_name string, state string")
    row = fact_analytics.warehouse_summary_rebuild(facts, operators).first()
    assert (row.total, row.mean, row.stddev) == (11 * amount, amount, D("0.00"))


def test_merged_moments_equal_one_pass(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS registry_id", "id % 7 AS part", "CAST(id * id % 1013 - 300.5 AS decimal(18,4)) AS amount")
    parts = moments.amount_moments(rows, ["registry_id", "part"]).drop("part")
    merged = moments.merge_moments(moments.merge_moments(parts, ["registry_id"]), ["registry_id"])
    whole = moments.amount_moments(rows, ["registry_id"])
    for a, b in zip(merged.orderBy("registry_id").collect(), whole.orderBy("registry_id").collect()):
        assert a[:4] == b[:4] and abs(a.squares - b.squares) < 1e-6 * b.squares
