"""quarterbook: quarterly health-plan ledger analytics on Spark.

The package turns raw quarterly accounting statements of health-plan operators into a small
star schema (operators, expenses, summary) and answers growth, regional, peer-comparison,
search and history questions over it. Everything is a DataFrame job that Spark plans and runs.

Layout:
    functions/  column expressions (money, dates, keys, text)
    sources/    table access, ZIP archives, CSV files, warehouse files
    operators/  DataFrame -> DataFrame steps of the ledger flow and the analytics
    plans/      runnable jobs over a folder of tables, and the end-to-end refresh
    streaming/  the same ingest and totals as Structured Streaming queries
"""

__version__ = "0.1.0"
