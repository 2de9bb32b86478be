"""Streaming operator-period totals over arriving fact lines, late lines for old periods included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_run_dir
from .common import landing_stream, read_batches, run_until_caught_up, write_batch

TOTALS_SCHEMA = T.StructType([
    T.StructField("registry_id", T.LongType()),
    T.StructField("period", T.DateType()),
    T.StructField("total", T.DecimalType(25, 2)),
])


def start_period_totals(spark: SparkSession, facts_folder: str, out_dir: str, checkpoint_dir: str,
                        facts_name: str = "wh_expenses", max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stateful aggregation; each batch adds the totals that it changed.

    The running sums live in the checkpointed state store, keyed by (registry_id, period), so a
    restart resumes them without counting any line twice. There is no watermark: a line for an
    old period updates that period whenever it arrives. The state holds one row per operator
    and period, which grows with the number of operators, not with the number of lines.
    """
    lines = landing_stream(spark, facts_folder, facts_name, None, max_files_per_trigger)
    totals = (lines.groupBy("registry_id", "period")
              .agg(F.sum("amount").cast("decimal(25,2)").alias("total")))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total of every operator and period among the batches so far."""
    changes = read_batches(spark, out_dir, T.StructType([*TOTALS_SCHEMA, T.StructField("batch_id", T.LongType())]))
    return changes.groupBy("registry_id", "period").agg(F.max_by("total", "batch_id").alias("total"))


def operator_period_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the totals stream over the folder's fact table until caught up; return the totals."""
    state = new_run_dir(spark, "operator_period_totals_stream")
    run_until_caught_up(start_period_totals(spark, base_dir, f"{state}/totals", f"{state}/checkpoint"))
    return current_totals(spark, f"{state}/totals")
