"""Hand-written vectors for the ledger, registry and warehouse rules.

All operator names, numbers and tax ids below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.functions.dates import parse_period, period_from_path
from quarterbook.functions.keys import integer_text, operator_id, tax_id_valid
from quarterbook.operators import fact_analytics as fa
from quarterbook.operators import ledger, lookup, registry, warehouse_load
from quarterbook.operators.registry import EmptyRegistryError

LINE_SCHEMA = ("member_id bigint, line_no int, data string, reg_ans string, cd_conta_contabil string, "
               "descricao string, vl_saldo_inicial string, vl_saldo_final string")
MEMBER_SCHEMA = ("member_id bigint, archive_path string, member_name string, header_line string, "
                 "byte_size bigint, received_at timestamp")
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def col_values(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_leaf_accounts_one_file(spark):
    rows = [(1, i, None, "1", c, "Despesa", None, "1,00") for i, c in enumerate(["4", "41", "411", "412", "42"])]
    got = sorted(r.account for r in ledger.leaf_accounts(lines_df(spark, rows)).collect())
    assert got == ["411", "412", "42"]


def test_leaf_scope_is_the_file_across_operators(spark):
    same = [(1, 1, None, "10", "41", "Despesa", None, "1"), (1, 2, None, "20", "411", "Despesa", None, "1")]
    other = [(1, 1, None, "10", "41", "Despesa", None, "1"), (2, 1, None, "20", "411", "Despesa", None, "1")]
    assert sorted(r.account for r in ledger.leaf_accounts(lines_df(spark, same)).collect()) == ["411"]
    assert sorted(r.account for r in ledger.leaf_accounts(lines_df(spark, other)).collect()) == ["41", "411"]


def test_leaf_accounts_trim_and_ignore_empty(spark):
    rows = [(1, 1, None, "1", " 41 ", "x", None, "1"), (1, 2, None, "1", "411", "x", None, "1"),
            (1, 3, None, "1", "", "x", None, "1"), (1, 4, None, "1", None, "x", None, "1")]
    assert [r.account for r in ledger.leaf_accounts(lines_df(spark, rows)).collect()] == ["411"]


def test_account_ancestry_chain(spark):
    rows = [(1, i, None, "1", c, "x", None, "1") for i, c in enumerate(["4", "41", "4111", "42", "5"])]
    got = {r.account: (r.parent, r.depth) for r in ledger.account_ancestry(lines_df(spark, rows)).collect()}
    assert got == {"4": (None, 0), "41": ("4", 1), "4111": ("41", 2), "42": ("4", 1), "5": (None, 0)}


def _member(spark, member_id, path, header=HEADER, name="a.csv"):
    return (member_id, path, name, header, 1, dt.datetime(2024, 1, 1))


def _stage(spark, members, lines):
    return ledger.process_ledger_files(spark.createDataFrame(members, MEMBER_SCHEMA), lines_df(spark, lines))


def test_parent_with_other_description_still_removed(spark):
    members = [_member(spark, 1, "2024/Q1/1T2024.zip")]
    lines = [(1, 2, "2024-01-01", "1", "41", "Despesas", None, "1,00"),
             (1, 3, "2024-01-01", "1", "411", "Receita", None, "2,00")]
    assert _stage(spark, members, lines).count() == 0


def test_amounts_by_file_format(spark):
    members = [_member(spark, m, "2024/Q1/1T2024.zip") for m in (1, 2, 3)]
    br = ["1.234,56", "R$ 1.000,00", "R$ -5,00", "1234.56", "n/d", "(5,00)", "-R$ 5,00", None, "-"]
    lines = [(1, i, "2024-01-01", "1", f"4{i:02d}", "Despesa", None, v) for i, v in enumerate(br)]
    lines += [(2, i, "2024-01-01", "1", f"4{i:02d}", "Despesa", None, v) for i, v in enumerate(["1234.56", "1.234"])]
    got = {(r.member_id, r.line_no): r.amount for r in _stage(spark, members, lines).collect()}
    expected_br = [Decimal("1234.56"), Decimal("1000"), Decimal("-5"), Decimal("123456"), 0, 0, 0, None, 0]
    for i, v in enumerate(expected_br):
        assert got[(1, i)] == (Decimal(v) if v is not None else None), (i, br[i], got[(1, i)])
    assert got[(2, 0)] == Decimal("1234.56") and got[(2, 1)] == Decimal("1.234")


def test_period_from_path_vectors(spark):
    got = col_values(spark, ["2025/Q2/2T2025.zip", "2025/extra/x.zip", "misc/x.zip", "x.zip",
                             "a/2024/Q4/b.zip", "2024/x.zip"], period_from_path)
    assert got == [dt.date(2025, 6, 30), dt.date(2025, 1, 1), None, None, dt.date(2024, 12, 31), None]


def test_file_without_period_column_uses_path_or_is_skipped(spark):
    header = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"
    members = [_member(spark, 1, "2025/Q2/2T2025.zip", header), _member(spark, 2, "misc/avulso.zip", header)]
    lines = [(1, 2, None, "1", "41", "Despesa", None, "1,00"), (2, 2, None, "1", "41", "Despesa", None, "1,00")]
    got = [(r.member_id, r.period) for r in _stage(spark, members, lines).collect()]
    assert got == [(1, "2025-06-30")]


def test_missing_required_column_drops_file(spark):
    members = [_member(spark, 1, "2024/Q1/1T2024.zip", "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL")]
    lines = [(1, 2, "2024-01-01", "1", "41", "Despesa", None, "1,00")]
    assert _stage(spark, members, lines).count() == 0


def test_header_case_quotes_and_commas(spark):
    members = spark.createDataFrame([_member(spark, 1, "p", ' "data" , reg_ans,cd_conta_contabil,Descricao,vl_saldo_final '),
                                     _member(spark, 2, "p", "REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL")], MEMBER_SCHEMA)
    got = {r.member_id: (r.period_column, r.usable) for r in ledger.member_header_map(members).collect()}
    assert got == {1: ("DATA", True), 2: (None, False)}


def test_period_parse_vectors(spark):
    got = col_values(spark, ["2025-04-01", "2025-02-30", "01/02/2024", "2024-01-01 00:00:00", "31/13/2022", "n/d", ""],
                     parse_period)
    assert got == [dt.date(2025, 4, 1), None, dt.date(2024, 2, 1), dt.date(2024, 1, 1), None, None, None]


def test_consolidate_drops_zero_keeps_null_and_negative(spark):
    schema = "member_id bigint, line_no int, registry_id bigint, account string, description string, amount decimal(18,4), period string"
    staged = spark.createDataFrame([(1, 1, 7, "41", "d", Decimal("0"), "2024-01-01"),
                                    (1, 2, 7, "42", "d", Decimal("-1"), "2024-01-01"),
                                    (1, 3, 7, "43", "d", None, "2024-01-01"),
                                    (2, 3, 7, "43", "d", None, "2024-01-01"),
                                    (2, 4, 7, "44", "d", Decimal("5"), "01/01/2024")], schema)
    got = sorted((r.account, r.amount, r.period) for r in ledger.consolidate_statements(staged).collect())
    assert got == [("42", Decimal("-1"), dt.date(2024, 1, 1)), ("43", None, dt.date(2024, 1, 1)),
                   ("44", Decimal("5"), dt.date(2024, 1, 1))]


def test_operator_id_vectors(spark):
    got = col_values(spark, ["007", "123.0", "abc", " 310001 ", "0310001", "310001.0", "N/D", "", "??", "12.5",
                             "99999999999999999999", "-3"], operator_id)
    assert got == [7, 123, None, 310001, 310001, 310001, None, None, None, None, None, -3]


def test_tax_id_normalize_vectors(spark):
    got = col_values(spark, ["04439627000102", "4439627000102.0", "11.222.333/0001-81", " ", "00000000000000"],
                     integer_text)
    assert got == ["4439627000102", "4439627000102", None, None, "0"]


def test_tax_id_check_vectors(spark):
    good = ["11.222.333/0001-81", "11444777000161", "00000000000191", "04439627000102"]
    bad = ["11222333000182", "4439627000102", "00000000000000", "", None]
    assert col_values(spark, good, tax_id_valid) == [True] * 4
    assert col_values(spark, bad, tax_id_valid) == [False] * 5


ENRICHED_SCHEMA = ("registry_id bigint, tax_id string, legal_name string, category string, state string, "
                   "period date, year int, amount decimal(18,4), description string, account string, match_status string")


def test_validation_status(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, "11222333000182", " ", "c", "s", d, 2024, Decimal("0"), "x", "4", "ENCONTRADO"),
            (2, "11444777000161", "Alfa", "c", "s", d, 2024, None, "x", "4", "ENCONTRADO"),
            (3, "11444777000161", "Alfa", "c", "s", d, 2024, Decimal("3"), "x", "4", "ENCONTRADO"),
            (4, None, None, "c", "s", d, 2024, Decimal("-1"), "x", "4", "NAO_ENCONTRADO")]
    got = {r.registry_id: r.validation_status
           for r in registry.validate_enriched_lines(spark.createDataFrame(rows, ENRICHED_SCHEMA)).collect()}
    assert got == {1: "CNPJ_INVALIDO;VALOR_NAO_POSITIVO;RAZAO_SOCIAL_VAZIA", 2: "VALIDO",
                   3: "VALIDO", 4: "CNPJ_INVALIDO;VALOR_NAO_POSITIVO;RAZAO_SOCIAL_VAZIA"}


REG_SCHEMA = ("registro_ans string, cnpj string, razao_social string, nome_fantasia string, modalidade string, "
              "cidade string, uf string, data_registro_ans string")


def test_enrich_duplicates_multiply_and_status_needs_tax_id(spark):
    schema = ("registry_id bigint, tax_id string, legal_name string, period date, year int, amount decimal(18,4), "
              "description string, account string")
    lines = spark.createDataFrame([(7, None, None, dt.date(2024, 1, 1), 2024, Decimal("1"), "d", "4"),
                                   (8, None, None, dt.date(2024, 1, 1), 2024, Decimal("1"), "d", "4"),
                                   (None, None, None, dt.date(2024, 1, 1), 2024, Decimal("1"), "d", "4")], schema)
    reg = spark.createDataFrame([("007", "1", "A", None, None, None, "SP", None),
                                 ("7.0", "2", "B", None, "M", None, None, None),
                                 ("8", None, "C", None, None, None, None, None),
                                 (None, "9", "N", None, None, None, None, None)], REG_SCHEMA)
    got = sorted((r.registry_id or 0, r.tax_id or "", r.category, r.state, r.match_status)
                 for r in registry.enrich_with_registry(lines, reg).collect())
    assert got == [(0, "", "DESCONHECIDO", "DESCONHECIDO", "NAO_ENCONTRADO"),
                   (7, "1", "DESCONHECIDO", "SP", "ENCONTRADO"),
                   (7, "2", "M", "DESCONHECIDO", "ENCONTRADO"),
                   (8, "", "DESCONHECIDO", "DESCONHECIDO", "NAO_ENCONTRADO")]
    with pytest.raises(EmptyRegistryError):
        registry.enrich_with_registry(lines, spark.createDataFrame([], REG_SCHEMA))


def test_summary_statistics(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, "t", "A", "c", "SP", d, 2024, Decimal(v), "x", "4", "ENCONTRADO") for v in (10, 20, 60)]
    rows += [(2, "t", "B", "c", "SP", d, 2024, Decimal(5), "x", "4", "ENCONTRADO"),
             (3, "t", "C", "c", "SP", d, 2024, None, "x", "4", "ENCONTRADO"),
             (4, "t", None, "c", "SP", d, 2024, Decimal(1), "x", "4", "ENCONTRADO")]
    got = {r.legal_name: (r.total, r.mean, r.stddev, r.rank) for r in warehouse_load.ranked_summary(
        warehouse_load.expense_summary(spark.createDataFrame(rows, ENRICHED_SCHEMA))).collect()}
    assert got == {"A": (Decimal("90.00"), Decimal("30.00"), Decimal("26.46"), 1),
                   "B": (Decimal("5.00"), Decimal("5.00"), None, 2),
                   "C": (Decimal("0.00"), None, None, 3)}


def test_dimension_picks_smallest_row_nulls_last_and_needs_tax_id(spark):
    d = dt.date(2024, 1, 1)
    rows = [(7, None, "Z", "c", "s", d, 2024, Decimal(1), "x", "4", "NAO_ENCONTRADO"),
            (7, "0012", "B", "c", "s", d, 2024, Decimal(1), "x", "4", "ENCONTRADO"),
            (7, "0012", "A", None, "s", d, 2024, Decimal(1), "x", "4", "ENCONTRADO"),
            (None, "55", "N", "c", "s", d, 2024, Decimal(1), "x", "4", "ENCONTRADO"),
            (9, "1.2", "P", "c", "s", d, 2024, Decimal(1), "x", "4", "ENCONTRADO")]
    got = [tuple(r) for r in warehouse_load.operator_dimension(spark.createDataFrame(rows, ENRICHED_SCHEMA)).collect()]
    assert got == [(7, "12", "A", None, "s")]


def _small_warehouse(spark):
    ops = spark.createDataFrame([(1, "111", "Alfa", "c", "SP"), (2, "222", "Beta", "c", "SP"),
                                 (3, "333", "Gama", "c", "RJ"), (4, "444", "Delta", "c", "MG")],
                                "registry_id bigint, tax_id string, legal_name string, category string, state string")
    cells = {1: (100, 200, 150), 2: (300, 400, 600), 3: (200, 300, None), 4: (None, 100, 450)}
    periods = [dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1)]
    rows = [(rid, p, p.year, "4", "d", Decimal(v)) for rid, vs in cells.items()
            for p, v in zip(periods, vs) if v is not None]
    facts = spark.createDataFrame(rows, "registry_id bigint, period date, year int, account string, "
                                        "description string, amount decimal(15,2)")
    return ops, facts


def test_small_warehouse_queries(spark):
    ops, facts = _small_warehouse(spark)
    growth = [(r.legal_name, r.growth_pct) for r in fa.growth_top5(facts, ops).orderBy("rank").collect()]
    assert growth == [("Beta", 100.0), ("Alfa", 50.0)]
    states = [(r.state, float(r.total), r.operators, r.per_operator)
              for r in fa.states_top5(facts, ops).orderBy("rank").collect()]
    assert states == [("SP", 1750.0, 2, 875.0), ("MG", 550.0, 1, 550.0), ("RJ", 500.0, 1, 500.0)]
    assert fa.above_average_count(facts).first()["operators"] == 1
    stats = fa.global_stats(facts).first()
    assert float(stats["total"]) == 2800.0 and stats["mean"] == 280.0


def test_search_accents_wildcards_and_paging(spark):
    ops = spark.createDataFrame([(1, "1", "ALFA SAÚDE"), (2, "2", "Beta"), (3, "", "ALFA SAÚDE"), (4, None, "x")],
                                "registry_id bigint, tax_id string, legal_name string").withColumns(
        {"category": F.lit("c"), "state": F.lit("s")})
    def ids(s):
        return [r.registry_id for r in lookup.operator_search_page(ops, s, 1, 10).collect()]
    assert ids("saúde") == [1] and ids("saude") == [] and ids("a_fa") == [1] and ids("") == [1, 2]
    assert [r.registry_id for r in lookup.operator_search_page(ops, None, 2, 1).collect()] == [2]
    assert tuple(lookup.operator_count(ops, None, 1).first()) == (2, 2)
    assert tuple(lookup.operator_count(ops, "zzz", 10).first()) == (0, 0)
    with pytest.raises(ValueError):
        lookup.operator_search_page(ops, None, 0, 10)


def test_lookup_by_tax_id_rejects_duplicates(spark):
    ops = spark.createDataFrame([(1, "5", "A", "c", "s"), (2, "5", "B", "c", "s"), (3, "6", "C", "c", "s")],
                                "registry_id bigint, tax_id string, legal_name string, category string, state string")
    assert [r.registry_id for r in lookup.operator_by_tax_id(ops, "6").collect()] == [3]
    assert lookup.operator_by_tax_id(ops, "06").count() == 0
    with pytest.raises(ValueError):
        lookup.operator_by_tax_id(ops, "5")


def test_consolidate_options(spark):
    schema = "member_id bigint, line_no int, registry_id bigint, account string, description string, amount decimal(18,4), period string"
    staged = spark.createDataFrame([(1, 1, 7, "41", "d", Decimal("0"), "2024-03-31"),
                                    (1, 2, 7, "42", "d", Decimal("2"), "2024-02-10")], schema)
    got = sorted((r.account, r.period) for r in ledger.consolidate_statements(staged, keep_zero=True, snap_to_quarter=True).collect())
    assert got == [("41", dt.date(2024, 1, 1)), ("42", dt.date(2024, 1, 1))]


def test_tax_id_padding(spark):
    got = col_values(spark, ["4439627000102", "04439627000102.0", "123456789012345", "x"],
                     lambda c: integer_text(c, pad=14))
    assert got == ["04439627000102", "04439627000102", "123456789012345", None]


def test_enrich_first_match_keeps_one_row(spark):
    schema = ("registry_id bigint, tax_id string, legal_name string, period date, year int, amount decimal(18,4), "
              "description string, account string")
    lines = spark.createDataFrame([(7, None, None, dt.date(2024, 1, 1), 2024, Decimal("1"), "d", "4")], schema)
    reg = spark.createDataFrame([("7", "2", "B", None, None, None, None, None),
                                 ("7", "1", "A", None, None, None, None, None),
                                 ("7", None, "0", None, None, None, None, None)], REG_SCHEMA)
    got = [(r.tax_id, r.legal_name) for r in registry.enrich_with_registry(lines, reg, first_match=True).collect()]
    assert got == [("1", "A")]


def test_summary_per_period_grain(spark):
    rows = [(1, "t", "A", "c", "SP", dt.date(2024, 1, 1), 2024, Decimal(10), "x", "4", "ENCONTRADO"),
            (1, "t", "A", "c", "SP", dt.date(2024, 1, 1), 2024, Decimal(20), "x", "4", "ENCONTRADO"),
            (1, "t", "A", "c", "SP", dt.date(2024, 4, 1), 2024, Decimal(60), "x", "4", "ENCONTRADO")]
    r = warehouse_load.expense_summary(spark.createDataFrame(rows, ENRICHED_SCHEMA), grain="period").first()
    assert (r.total, r.mean, r.stddev) == (Decimal("90.00"), Decimal("45.00"), Decimal("21.21"))


def test_period_from_path_more_layouts(spark):
    paths = ["/2024/Q1/x.zip", "2024//x.zip", "2024/2025/x.zip", "12345/Q1/x.zip", "a/b/2023/Q3/c/x.zip",
             "2024", "2024/", "x/2024/Q5/y.zip", None]
    got = col_values(spark, paths, period_from_path)
    assert got == [dt.date(2024, 3, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, dt.date(2023, 9, 30),
                   None, None, dt.date(2024, 1, 1), None]
