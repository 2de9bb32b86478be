"""Rerunnable ingest of the archives not held yet.

State lives in one folder: ``manifest`` lists archives this job has processed, and
``staged`` holds their lines partitioned by archive. Staged lines are written with dynamic
partition overwrite before the manifest is appended, so a run stopped in between and run again
rewrites the same archive partitions instead of adding their lines twice, and a run after a
completed one finds nothing new.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import archives, ledger
from ..session import new_run_dir
from ..sources.tables import path_kind, read_table

STAGED_COLUMNS = ["member_id", "line_no", "registry_id", "account", "description", "amount", "period"]


def refresh_new_archives(spark: SparkSession, base_dir: str, state_dir: str) -> DataFrame:
    """Stage the ledger files of archives neither held nor processed before; return this run's lines."""
    manifest_path, staged_path = f"{state_dir}/manifest", f"{state_dir}/staged"
    held = read_table(spark, base_dir, "held_archives").select("archive_path")
    if path_kind(spark, manifest_path):
        held = held.unionByName(spark.read.parquet(manifest_path).select("archive_path"))
    todo = archives.new_archives(read_table(spark, base_dir, "ledger_archives"), held)
    run_id = uuid.uuid4().hex[:12]
    todo_path = f"{state_dir}/runs/{run_id}/todo"
    todo.select("archive_path").write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)

    members = read_table(spark, base_dir, "ledger_members").join(todo, "archive_path", "left_semi")
    lines = ledger.lines_of_members(read_table(spark, base_dir, "ledger_lines"), members)
    staged = ledger.process_ledger_files(members, lines)
    staged = staged.join(members.select("member_id", "archive_path"), "member_id", "inner")
    (staged.select(*STAGED_COLUMNS, "archive_path").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("archive_path").parquet(staged_path))

    processed_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (todo.select("archive_path", F.lit(processed_at).alias("processed_at"), F.lit(run_id).alias("run_id"))
     .write.mode("append").parquet(manifest_path))

    if not path_kind(spark, staged_path):
        return staged.select(*STAGED_COLUMNS).limit(0)
    return (spark.read.parquet(staged_path).join(todo, "archive_path", "left_semi")
            .select(*STAGED_COLUMNS))


def incremental_quarter_refresh(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """One refresh run: the lines of every archive neither held nor processed before.

    Runs that share a ``state_dir`` go on from each other; without one, the run starts afresh.
    """
    return refresh_new_archives(spark, base_dir, state_dir or new_run_dir(spark, "incremental_quarter_refresh"))


NEW_ARCHIVE_LINES_SQL = f"""
WITH s AS ({ledger.STAGED_SQL})
SELECT s.* FROM s JOIN ledger_members m USING (member_id)
WHERE m.archive_path NOT IN (SELECT archive_path FROM held_archives WHERE archive_path IS NOT NULL)
"""
