"""Ledger lines kept in a folder per archive, so that a run reads only the archives it wants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def store_lines(lines: DataFrame, members: DataFrame, path: str) -> DataFrame:
    """Write ledger lines partitioned by the archive of their file, and return the table.

    Archives already under ``path`` are replaced when the lines hold them and else left as they are, so
    new archives can be added. Lines of unknown files are left out.
    """
    placed = lines.join(members.select("member_id", "archive_path").distinct(), "member_id")
    # Rebalancing gives a task few archives, and a large archive several tasks.
    placed.select(*lines.columns, "archive_path").hint("rebalance", "archive_path").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("archive_path").parquet(path)
    return stored_lines(lines.sparkSession, path, lines.schema)


def stored_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored lines with their ``archive_path``; ``schema`` is that of the lines."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("archive_path", T.StringType())])).parquet(path)


def lines_of_archives(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored lines of the listed archives (``archive_path``); the folders of others are not opened.

    The planner prunes partitions by the archives that it finds when the query runs.
    """
    return lines.join(archives.select("archive_path"), "archive_path", "left_semi").drop("archive_path")
