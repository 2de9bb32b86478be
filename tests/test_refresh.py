"""Refreshes that read only part of the input, and lookups of many operators at once."""

import datetime as dt
import os

import pytest

from oracle import assert_same, duck
from quarterbook.operators import archives, lookup, warehouse_load
from quarterbook.plans import pipeline
from quarterbook.plans import warehouse_jobs as wj
from quarterbook.sources import ledger_store
from quarterbook.sources.tables import read_table
from test_plans import plan_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_newest_quarters_give_the_facts_of_their_archives_alone(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    for as_of, n in ((dt.date(2021, 10, 1), 3), (dt.date(2018, 1, 1), 3)):
        got = pipeline.latest_quarters_refresh(spark, base, as_of, n)
        con = duck(base)
        con.execute(f"CREATE TABLE chosen AS SELECT ledger_archives.archive_path FROM ledger_archives JOIN ({archives.latest_quarters_sql(as_of, n)}) q "
                    "ON q.year = ledger_archives.year AND quarter_dir = 'Q' || q.quarter")
        for name in ("ledger_members", "ledger_lines"):
            con.execute(f"CREATE TABLE some_{name} AS SELECT * FROM {name} WHERE member_id IN "
                        "(SELECT member_id FROM ledger_members WHERE archive_path IN (FROM chosen))")
        for name in ("ledger_members", "ledger_lines"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS FROM some_{name}")
        want = con.execute(warehouse_load.EXPENSES_SQL).fetchall()
        assert_same([tuple(r) for r in got.collect()], want)
        assert bool(want) == (as_of.year == 2021)


def test_only_the_folders_of_chosen_archives_are_read(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    members, listing = read_table(spark, base, "ledger_members"), read_table(spark, base, "ledger_archives")
    store = ledger_store.store_lines(read_table(spark, base, "ledger_lines"), members, scratch)
    chosen = archives.archives_of_quarters(listing, archives.latest_quarters(listing, dt.date(2021, 10, 1)))
    lines = ledger_store.lines_of_archives(store, chosen)
    assert "dynamicpruning" in plan_text(lines)
    os.makedirs(f"{scratch}/archive_path=unread.zip")
    with open(f"{scratch}/archive_path=unread.zip/part.parquet", "w") as file:
        file.write("made up for the test: opening this file would fail")
    assert lines.count() > 0


def test_adding_archives_leaves_the_stored_ones(spark, scratch):
    members = spark.createDataFrame([(1, "2024/Q1/a.zip"), (2, "2024/Q2/b.zip")], "member_id long, archive_path string")
    lines = spark.createDataFrame([(1, "x"), (2, "y"), (3, "of no known file")], "member_id long, data string")
    ledger_store.store_lines(lines.filter("member_id = 1"), members, scratch)
    both = ledger_store.store_lines(lines.filter("member_id > 1"), members, scratch)
    assert sorted(map(tuple, both.collect())) == [(1, "x", "2024/Q1/a.zip"), (2, "y", "2024/Q2/b.zip")]


def test_histories_of_a_list_equal_single_lookups(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = wj.bulk_operator_history(spark, base).collect()
    assert {r.registry_id is None for r in rows} == {True, False}
    ids = sorted({r.tax_id for r in rows if r.expense_id is None})[:2] + sorted({r.tax_id for r in rows if r.expense_id is not None})[:3]
    for tax_id in ids:
        own = [(r.year, r.period, r.account, r.description, r.amount) for r in rows if r.tax_id == tax_id and r.expense_id is not None]
        assert_same(own, [tuple(r) for r in wj.operator_expense_history(spark, base, tax_id).collect()])


def test_facts_are_filtered_by_a_long_list_before_their_shuffle(spark, data_root):
    base = f"{data_root}/sf0.01"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",  # as if the list were long and the facts large
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        operators = read_table(spark, base, "wh_operators")
        plan = plan_text(lookup.bulk_operator_history(operators.select("tax_id"), operators, read_table(spark, base, "wh_expenses")))
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "might_contain" in plan
