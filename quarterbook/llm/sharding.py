"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Equal texts form one group that is never divided. Each group starts as a partition with all its
bytes in one bin; the two partitions with the largest spread are combined again and again, the
fullest bins of one with the emptiest of the other. Differencing works on any set of partial
partitions, so it runs on many small sets in parallel, then on what they return, level by level,
until one set is left.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.storage import stored, text_key, whole_text

#: Partial partitions that one task, and in the end the driver, combines.
SET_SIZE = 2048
#: Documents numbered by one task.
NUMBERED_ROWS = 50_000


def difference(parts: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions: the bins' sums, and for each part the bin that each of its bins joins."""
    bins = len(parts[0])
    orders = [sorted(range(bins), key=part.__getitem__, reverse=True) for part in parts]
    sums = [[part[k] for k in order] for part, order in zip(parts, orders)]  # of every node, largest first
    joined: list[tuple[int, int, list[int]]] = []  # of the nodes after the parts: left, right, order of the new bins
    heap = [(s[-1] - s[0], node) for node, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = [a + b for a, b in zip(sums[left], reversed(sums[right]))]
        order = sorted(range(bins), key=both.__getitem__, reverse=True)
        sums.append([both[k] for k in order])
        joined.append((left, right, order))
        heapq.heappush(heap, (sums[-1][-1] - sums[-1][0], len(sums) - 1))

    to = {len(sums) - 1: list(range(bins))}  # for each node, the final bin of each of its bins
    for node in range(len(sums) - 1, len(parts) - 1, -1):
        left, right, order = joined[node - len(parts)]
        final, to[left], to[right] = to.pop(node), [0] * bins, [0] * bins
        for k, bin_ in enumerate(order):
            to[left][bin_] = to[right][bins - 1 - bin_] = final[k]
    places = [[0] * bins for _ in parts]
    for part, order in enumerate(orders):
        for k, bin_ in enumerate(order):
            places[part][bin_] = to[part][k]
    return sums[-1], places


def _difference_set(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")  # ties fall the same way in every run
    sums, places = difference([[int(x) for x in part] for part in rows["sums"]])
    return pd.DataFrame({"part": rows["part"], "set": rows["set"], "places": places, "sums": [sums] * len(rows)})


def balanced_groups(groups: DataFrame, shards: int, set_size: int = SET_SIZE) -> DataFrame:
    """The shard of every group: key, shard. ``groups`` has key (binary, unique) and bytes (long)."""
    spark = groups.sparkSession
    parts = groups.select(F.col("key").alias("part"), F.concat(
        F.array("bytes"), F.array_repeat(F.lit(0).cast("long"), shards - 1)).alias("sums"))
    placed = groups.select("key", F.col("key").alias("part"), F.lit(0).alias("bin"))
    count = groups.count()
    while count > set_size:
        sets = -(-count // set_size)
        level = stored(parts.withColumn("set", F.pmod(F.xxhash64("part"), F.lit(sets))).groupBy("set").applyInPandas(
            _difference_set, "part binary, set long, places array<int>, sums array<long>"), "shard-sets")
        of_set = F.unhex(F.lpad(F.hex("set"), 16, "0"))
        placed = placed.join(level.select("part", "set", "places"), "part").select(
            "key", of_set.alias("part"), F.get("places", F.col("bin")).alias("bin"))
        parts = level.groupBy("set").agg(F.first("sums").alias("sums")).select(of_set.alias("part"), "sums")
        count = parts.count()
    last = parts.orderBy("part").collect()  # at most ``set_size`` rows
    places = difference([row["sums"] for row in last])[1] if last else []
    final = spark.createDataFrame([(row["part"], place) for row, place in zip(last, places)],
                                  "part binary, places array<int>")
    return placed.join(final, "part").select("key", F.get("places", F.col("bin")).alias("shard"))


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The place of every document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty. Equal texts share a
    shard, the shards' sizes are as near as that allows, and the slots of a shard count from 0
    without gaps. Repeated rows and null ids are placed like any other. Other columns are not read.
    """
    text = whole_text(F.col("text"))
    sized = stored(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), text_key(text).alias("key")), "sized-texts")
    groups = stored(sized.groupBy("key").agg(F.sum("size").alias("bytes")), "text-groups")
    pieces = 1 + sized.count() // NUMBERED_ROWS
    placed = stored(sized.join(balanced_groups(groups, shards), "key").select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(pieces)).alias("piece")), "sharded")

    counts = placed.groupBy("shard", "piece").count()
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("place", F.row_number().over(order) - 1).join(firsts, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
