"""Access to the source and warehouse tables of one folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'folder', 'file' or None when there is no such path, by the file system that holds it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
