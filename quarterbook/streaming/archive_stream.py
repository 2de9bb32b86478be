"""Streaming ingest of raw ZIP archives: each archive file is opened and staged exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import archive_ingest
from ..session import new_run_dir
from ..sources import zip_archives
from .common import batch_path, landing_stream, read_batches, run_until_caught_up, write_batch

STAGED_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("member_no", T.IntegerType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("registry_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("period", T.StringType()),
])


def start_archive_ingest(spark: SparkSession, blobs_folder: str, out_dir: str, checkpoint_dir: str,
                         blobs_name: str = "archive_blobs", max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start the stream: each batch's archives are scanned once, staged and reported.

    Unreadable archives become report rows and the stream goes on.
    """
    arrivals = landing_stream(spark, blobs_folder, blobs_name, None, max_files_per_trigger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        scan_dir = batch_path(f"{out_dir}/scan", batch_id)
        zip_archives.scan_archives(batch).write.mode("overwrite").parquet(scan_dir)
        scan = spark.read.parquet(scan_dir)
        staged_dir = batch_path(f"{out_dir}/staged", batch_id)
        write_batch(archive_ingest.stage_archives(scan), f"{out_dir}/staged", batch_id)
        write_batch(archive_ingest.ingest_report(scan, spark.read.parquet(staged_dir)),
                    f"{out_dir}/report", batch_id)

    writer = (arrivals.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def staged_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/staged", STAGED_SCHEMA).drop("member_no")


def archive_blob_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the archive stream over the folder's blob table until caught up; return staged lines."""
    state = new_run_dir(spark, "archive_blob_stream")
    run_until_caught_up(start_archive_ingest(spark, base_dir, f"{state}/out", f"{state}/checkpoint"))
    return staged_so_far(spark, f"{state}/out")
