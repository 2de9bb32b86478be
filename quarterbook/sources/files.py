"""File sinks: Parquet tables, checked replacement of stored tables, CSV and compressed exports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir


class TableCheckError(RuntimeError):
    """A computed table failed its checks, so the stored table was left as it was."""


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage for later steps.

    The schema is given to the reader, so a table without rows reads back as an empty one.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Keep an intermediate table in the shared work folder and go on from it."""
    return write_parquet(df, new_run_dir(df.sparkSession, label))


def require(problems: dict, what: str) -> None:
    """Raise unless every count but ``rows`` is zero."""
    found = {k: v for k, v in problems.items() if k != "rows" and v}
    if found:
        raise TableCheckError(f"{what} failed its checks: {found}")


def publish_tables(root: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                   verify: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write tables once, as a new version under ``root``, and switch to them together.

    Readers find the current version through ``published_table``. It changes only when every table
    is written and ``verify`` has passed, so a failure at any point leaves the old tables in use.
    """
    version = uuid.uuid4().hex
    written = {name: write_parquet(df, f"{root}/{version}/{name}", (partition_by or {}).get(name))
               for name, df in tables.items()}
    if verify:
        verify(written)
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(time.time_ns(), version)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/published")
    return written


PUBLISHED_SCHEMA = "published_at long, version string"


def published_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a table's current version."""
    versions = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/published")
    return f"{root}/{versions.agg(F.max_by('version', 'published_at')).first()[0]}/{name}"


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(published_path(spark, root, name))


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Comma-separated UTF-8 with a header; a previous export at the path is replaced.

    Rows keep the DataFrame's order: a sorted DataFrame is written as range-ordered parts.
    """
    writer = (df.write.mode("overwrite").option("header", True).option("escape", '"')
              .option("encoding", "UTF-8"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
