"""Top-k and ranking helpers that never pull a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_root


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered from 1.

    `orderBy(...).limit(k)` is planned as a per-partition top-k merged on one task, so only
    k rows per partition move; numbering then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_order_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in `order` with a distributed sort.

    Rows are range-partitioned and sorted; each partition's row count is computed, turned into
    an offset over the (few) partitions, and added to the position inside the partition. The
    per-partition counts are bounded by the partition count, so they are safe to broadcast.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_pos = (sorted_df
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    # Fix the nondeterministic positions by cutting lineage into the shared checkpoint folder.
    work_root(df.sparkSession)
    with_pos = with_pos.checkpoint(eager=True)
    counts = with_pos.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    ranked = with_pos.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return (ranked
            .withColumn(rank_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
            .drop("_pid", "_mid", "_offset", "_first", "_n"))
