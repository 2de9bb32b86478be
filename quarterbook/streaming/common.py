"""Shared pieces of the streaming jobs: sources, idempotent batch sinks and running to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import path_kind


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(directory, file pattern) holding the arriving files of table `name` in `folder`.

    A table stored as a directory (``name.parquet/`` with part files, the usual layout on a
    cluster) streams that directory; a table kept as single files next to others streams the
    folder's files named ``name*.parquet``.
    """
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    return (table_dir, "*.parquet") if path_kind(spark, table_dir) == "folder" else (folder, f"{name}*.parquet")


def source_schema(spark: SparkSession, folder: str, name: str):
    directory, pattern = stream_source(spark, folder, name)
    return spark.read.option("pathGlobFilter", pattern).parquet(directory).schema


def landing_stream(spark: SparkSession, folder: str, name: str, schema=None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name` that appear in `folder` (see `stream_source`)."""
    directory, pattern = stream_source(spark, folder, name)
    schema = schema or source_schema(spark, folder, name)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt of the batch."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All rows written by the batches so far (empty with the schema when none yet)."""
    if path_kind(spark, out_dir) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(*schema.fieldNames())


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish, surfacing its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
