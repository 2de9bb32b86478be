"""The full refresh: raw ledger lines and the registry in, the three warehouse tables out.

Stages run in the order that decides the answer: leaf accounts before the keyword filter,
the money format before deduplication, the summary before the dimension and fact filters.
The enriched lines are stored once for all tables. The three tables are written as one new version
and come into use together, after their checks and the check of their keys have passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archives, ledger, registry
from ..session import new_run_dir
from ..sources.files import published_path, write_parquet
from ..sources.ledger_store import lines_of_archives, store_lines, stored_lines
from ..sources.tables import read_table
from .archive_jobs import DEFAULT_AS_OF, DEFAULT_QUARTERS
from .ledger_jobs import enriched_lines, export_summary, load_warehouse, summary_table


def refresh_warehouse(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run every stage into `out_dir` and return one row per warehouse table with its size."""
    enriched = enriched_lines(spark, base_dir, out_dir)
    tables = load_warehouse(enriched, out_dir, summary=summary_table(enriched))
    export_summary(tables["summary"], out_dir)
    sizes = [(name, df, published_path(spark, f"{out_dir}/warehouse", name)) for name, df in tables.items()]
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "rows",
                                                       F.lit(path).alias("path"))
             for name, df, path in sizes]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def ledger_to_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_warehouse(spark, base_dir, new_run_dir(spark, "ledger_to_warehouse"))


def latest_quarters_refresh(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, n: int = DEFAULT_QUARTERS,
                            line_store: str | None = None) -> DataFrame:
    """Refresh the warehouse from the newest ``n`` published quarters alone; return its expense facts.

    The archive decides what takes part, not the dates of its lines. ``line_store`` is a folder written by
    ``store_lines``, of which only the chosen archives are read; without one the folder's line table is
    stored that way first.
    """
    out = new_run_dir(spark, "latest_quarters_refresh")
    listing, members = read_table(spark, base_dir, "ledger_archives"), read_table(spark, base_dir, "ledger_members")
    lines = read_table(spark, base_dir, "ledger_lines")
    stored = stored_lines(spark, line_store, lines.schema) if line_store else store_lines(lines, members, f"{out}/lines")
    chosen = archives.archives_of_quarters(listing, archives.latest_quarters(listing, as_of, n))
    staged = ledger.process_ledger_files(members.join(chosen, "archive_path", "left_semi"), lines_of_archives(stored, chosen))
    enriched = write_parquet(registry.enrich_with_registry(
        ledger.consolidate_statements(staged), read_table(spark, base_dir, "operator_registry")), f"{out}/enriched")
    return load_warehouse(enriched, out, summary=summary_table(enriched))["expenses"]
