"""The full refresh: its three warehouse tables equal the reference statements of each table."""

from oracle import spark_vs_sql
from quarterbook.operators import warehouse_load
from quarterbook.plans import pipeline


def test_full_refresh_tables(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    report = {r.table: (r.rows, r.path) for r in pipeline.refresh_warehouse(spark, base, scratch).collect()}
    assert set(report) == {"operators", "expenses", "summary"}
    operators = spark.read.parquet(report["operators"][1])
    expenses = spark.read.parquet(report["expenses"][1]).select(*warehouse_load.EXPENSE_COLUMNS)
    summary = spark.read.parquet(report["summary"][1])
    spark_vs_sql(operators, base, warehouse_load.OPERATORS_SQL)
    spark_vs_sql(expenses, base, warehouse_load.EXPENSES_SQL)
    spark_vs_sql(summary, base, warehouse_load.SUMMARY_SQL)
    assert report["expenses"][0] == expenses.count() > 0
    exported = spark.read.option("header", True).csv(f"{scratch}/export/summary_csv_gz")
    assert exported.count() == summary.count()
