"""Results worked out by hand on a few invented rows."""

import datetime as dt
from decimal import Decimal

import pytest

from quarterbook.functions.money import is_plain_number, ledger_amount
from quarterbook.operators import fact_analytics as fa
from quarterbook.operators import ledger, warehouse_load

Q1, Q2, Q3 = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(1, Q1, "100"), (1, Q1, "100"), (1, Q2, "7"), (1, Q3, "250"), (2, Q1, "50"), (2, Q3, "25"), (3, Q1, "10"),
            (4, Q3, "10"), (5, Q1, "0"), (5, Q3, "9"), (6, Q1, "5"), (6, Q3, None), (9, Q1, "1"), (9, Q3, "4"), (1, None, "1000")]
    rows = [(k, i, p, p and p.year, None, None, a and Decimal(a)) for k, (i, p, a) in enumerate(rows)]
    return spark.createDataFrame(rows, "expense_id long, registry_id long, period date, year int, account string,"
                                       "description string, amount decimal(15,2)")


@pytest.fixture(scope="module")
def operators(spark):
    return spark.createDataFrame([(i, str(i), f"op{i}", "A" if i < 2 else "B", "SP" if i < 3 else "RJ") for i in range(1, 7)],
                                 "registry_id long, tax_id string, legal_name string, category string, state string")


def table(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()), key=str)


def test_first_and_last_period(facts):
    assert table(fa.period_bounds(facts)) == [(Q1, Q3)]


def test_boundary_pairs_need_both_periods(facts):
    assert table(fa.boundary_period_pairs(facts)) == [(1, 200, 250), (2, 50, 25), (5, 0, 9), (6, 5, None), (9, 1, 4)]


def test_growth_leaves_out_zero_bases_and_unknown_operators(facts, operators):
    assert table(fa.growth_all_operators(facts, operators)) == [(1, "op1", 200, 250, 25.0), (2, "op2", 50, 25, -50.0)]
    assert table(fa.growth_top5(facts, operators, 1)) == [(1, 1, "op1", 200, 250, 25.0)]


def test_totals_keep_null_periods_apart(facts):
    assert (1, None, 1000) in table(fa.operator_period_totals(facts)) and (1, Q1, 200) in table(fa.operator_period_totals(facts))


def test_integrity_check_names_orphans(facts, operators):
    found = [tuple(map(str, row)) for row in fa.integrity_check(operators, facts).collect()]
    assert found and all("9" in row for row in found)
    assert fa.integrity_check(operators, facts.filter("registry_id < 9")).isEmpty()


STAGED = "member_id long, line_no int, registry_id long, account string, description string, amount decimal(18,4), period string"


@pytest.fixture(scope="module")
def staged(spark):
    rows = [(10, 7, "41", "a", 5, "2024-01-01"), (10, 7, "41", "a", 5, "2024-01-01"), (10, 7, "42", "b", 3, "2024-03-31"),
            (20, 7, "41", "a", 8, "2024-01-01"), (5, 7, "41", "a", 6, "2024-01-01"), (10, 7, None, "c", 1, "2024-01-01"),
            (10, 8, "41", "a", None, "2024-01-01"), (10, None, "41", "a", 9, "2024-01-01"), (10, 7, "41", "a", 9, "n/d")]
    return spark.createDataFrame([(m, k, *rest[:3], rest[3] and Decimal(rest[3]), rest[4]) for k, (m, *rest) in enumerate(rows)], STAGED)


def test_restated_keys_show_their_range(staged):
    assert table(ledger.restatement_conflicts(staged)) == [(7, Q1, "41", 3, 3, 5, 8)]


def test_corrections_change_the_first_filed_total(spark, staged):
    members = spark.createDataFrame([(10, dt.datetime(2024, 4, 1)), (20, dt.datetime(2025, 4, 1)), (5, dt.datetime(2024, 9, 1))],
                                    "member_id long, received_at timestamp")
    assert table(ledger.restated_amount_delta(staged, members)) == [(7, Q1, 9, 12, 3, 1), (8, Q1, 0, 0, 0, 0)]


def test_the_last_received_file_replaces_earlier_lines(spark, staged):
    members = spark.createDataFrame([(10, dt.datetime(2024, 4, 1)), (20, dt.datetime(2025, 4, 1)), (5, dt.datetime(2024, 9, 1))],
                                    "member_id long, received_at timestamp")
    removed = spark.createDataFrame([(20, 99, 7, "42", "b", Decimal(0), "2024-01-01")], STAGED)
    assert table(ledger.corrected_ledger(staged.unionByName(removed), members)) == sorted([
        (7, Q1, 2024, "41", "a", 8.0), (7, Q1, 2024, None, "c", 1.0), (8, Q1, 2024, "41", "a", None),
        (None, Q1, 2024, "41", "a", 9.0), (7, None, None, "41", "a", 9.0)], key=str)


def test_a_line_break_after_a_number_makes_the_file_not_plain(spark):
    values = spark.createDataFrame([("1234.56\r",), ("1234.56",)], "v string")
    plain = is_plain_number(values["v"])
    assert [tuple(r) for r in values.select(plain, ledger_amount(values["v"], plain)).collect()] == [
        (False, Decimal("123456.0000")), (True, Decimal("1234.5600"))]


def test_refresh_changes_name_what_differs(spark, facts, operators):
    assert warehouse_load.dimension_changes(operators, operators, facts).isEmpty()
    new = spark.createDataFrame([(1, "1", "op1", "Z", None), (7, "7", "op7", "A", "SP")], operators.schema).unionByName(
        operators.filter("registry_id between 2 and 5"))
    rows = sorted(map(tuple, warehouse_load.dimension_changes(operators, new, facts).collect()))
    assert rows == [(1, "changed", ["category", "state"], 5), (6, "removed", [], 2), (7, "added", [], 0)]
