"""Helpers shared by the corpus operators: keys for texts and tables that cut the lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.session import new_run_dir


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def text_key(text: Column) -> Column:
    """Sixteen bytes that identify a text.

    Results that depend on the text alone are joined back by this key, so null or repeated
    document ids do no harm and copies share one result.
    """
    return F.unhex(F.md5(whole_text(text)))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    What follows starts from the files, so a lost executor never repeats the work before them.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def shared(frame: DataFrame, value: Any) -> Iterator[Broadcast]:
    """A broadcast value for the jobs that run inside the block.

    What a function carries along stays in the driver's memory until the JVM happens to collect it;
    this is freed at the end of the block, so large models don't pile up.
    """
    held = frame.sparkSession.sparkContext.broadcast(value)
    try:
        yield held
    finally:
        held.destroy()


#: A bitmap has 2^26 bits (8 MB) however many values it stands for.
BITMAP_BITS = 26


def bitmap(values: DataFrame) -> np.ndarray:
    """Which leading 26 bits occur in a frame of one long column; tasks use it to pass over other values.

    It never misses a value, and what it lets through is to be joined exactly.
    """
    value = F.col(values.columns[0])
    slot = F.shiftrightunsigned(value, 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    cells = values.select(F.shiftright(slot, 6).alias("cell"), bit.alias("bit")).groupBy("cell").agg(
        F.bit_or("bit").alias("bits")).toPandas()  # 2^20 rows at most
    out = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Places of the 64-bit values that the bitmap lets through."""
    slot = values >> np.uint64(64 - BITMAP_BITS)
    return np.flatnonzero(held[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
