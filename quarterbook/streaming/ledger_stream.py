"""Streaming staging of ledger files as they arrive, in the order their member rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import ledger
from ..session import new_run_dir
from ..sources.tables import read_table
from .common import landing_stream, read_batches, run_until_caught_up, write_batch

STAGED_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("registry_id", T.LongType()),
    T.StructField("account", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 4)),
    T.StructField("period", T.StringType()),
])


def start_ledger_ingest(spark: SparkSession, members_folder: str, lines_folder: str, out_dir: str,
                        checkpoint_dir: str, members_name: str = "ledger_members",
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream: each batch of arrived members is staged with its lines.

    All ledger rules are per file and a file arrives whole, so a batch is staged on its own;
    late files for old quarters are staged like any other, nothing is dropped for lateness. The
    line table of ``lines_folder`` is opened anew in every batch, so lines that landed after the
    start count; a member's lines must be there when its row arrives.
    """
    arrivals = landing_stream(spark, members_folder, members_name, None, max_files_per_trigger)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        lines = read_table(batch.sparkSession, lines_folder, "ledger_lines")
        write_batch(ledger.process_ledger_files(batch, ledger.lines_of_members(lines, batch)), out_dir, batch_id)

    writer = (arrivals.writeStream.foreachBatch(stage_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def staged_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, STAGED_SCHEMA)


def ledger_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the folder's member table until caught up and return the staged lines."""
    state = new_run_dir(spark, "ledger_stream_ingest")
    query = start_ledger_ingest(spark, base_dir, base_dir, f"{state}/staged", f"{state}/checkpoint")
    run_until_caught_up(query)
    return staged_so_far(spark, f"{state}/staged")
