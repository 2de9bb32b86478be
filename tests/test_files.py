"""File sources and sinks: registry CSV, stage CSV round trips, compressed export, checked replace.

The registry rows below are made up for the tests.
"""

import gzip
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarterbook.plans.ledger_jobs import load_warehouse
from quarterbook.sources.files import TableCheckError, publish_tables, published_table, require, write_csv


def test_compressed_export_replaces_previous(spark, scratch):
    df = spark.range(5).select(F.col("id").alias("n"))
    write_csv(df, f"{scratch}/gz", compression="gzip")
    write_csv(df.limit(2), f"{scratch}/gz", compression="gzip")
    lines = []
    for part in glob.glob(f"{scratch}/gz/*.csv.gz"):
        with gzip.open(part, "rt") as fh:
            lines += [ln for ln in fh.read().splitlines() if ln != "n"]
    assert sorted(lines) == ["0", "1"]


def test_failed_check_or_write_leaves_the_old_version(spark, scratch):
    good = spark.range(3).select(F.col("id").alias("k"))
    publish_tables(scratch, {"t": good, "u": good})

    def check(tables):
        require(tables["t"].agg((F.count("*") - F.count_distinct("k")).alias("duplicates")).first().asDict(), "t")

    with pytest.raises(TableCheckError):
        publish_tables(scratch, {"t": spark.range(4).select((F.col("id") % 2).alias("k"))}, verify=check)
    with pytest.raises(Exception):
        publish_tables(scratch, {"t": good.limit(1), "u": good.select(F.raise_error(F.lit("made to fail")).alias("k"))})
    assert published_table(spark, scratch, "t").count() == published_table(spark, scratch, "u").count() == 3
    publish_tables(scratch, {"t": good.filter("k < 0"), "u": good}, verify=check)
    assert published_table(spark, scratch, "t").count() == 0


@pytest.mark.parametrize("amount, text, fails", [("99999999999999.0", "d", True), ("1.0", "d" * 300, True), ("1.0", "d", False)])
def test_facts_that_do_not_fit_are_never_written(spark, scratch, amount, text, fails):
    import os
    enriched = spark.createDataFrame(
        [(7, "11222333000181", "Alfa", "Cooperativa", "SP", None, None, Decimal(amount), text, "41")],
        "registry_id long, tax_id string, legal_name string, category string, state string, period date, year int,"
        "amount decimal(18,4), description string, account string")
    if fails:
        with pytest.raises(TableCheckError):
            load_warehouse(enriched, scratch)
        assert not os.path.exists(f"{scratch}/warehouse")
    else:
        assert load_warehouse(enriched, scratch)["expenses"].count() == 1
        assert load_warehouse(enriched.filter("account = ''"), scratch)["expenses"].count() == 0


def test_register_views_for_sql(spark, data_root):
    from quarterbook.sources.tables import register_views
    register_views(spark, f"{data_root}/sf0.001", ["wh_expenses"])
    assert spark.sql("SELECT count(*) AS n FROM wh_expenses").first()["n"] > 0
