"""Exact deduplication that keeps very frequent texts out of the shuffle.

Misra-Gries summaries of each partition find the digests that may be frequent. Their exact counts
and winners fit a broadcast of bounded size, so copies of frequent texts are settled where they
are read; only the remaining digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quarterbook.llm.storage import stored
from quarterbook.llm.words import text_bytes

#: Counters of a summary, and the most rows that are ever broadcast: under 1 MB.
COUNTERS = 4096


@F.arrow_udf(BinaryType())
def normalized_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text after lower-casing A-Z; null counts as the empty text."""
    data, offsets = text_bytes(texts)
    return pa.array([hashlib.sha256(data[a:b].tobytes().lower()).digest() for a, b in zip(offsets[:-1], offsets[1:])],
                    pa.binary())


def summarize(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """The Misra-Gries summary of a partition's digests: at most ``counters`` digests with lower bounds.

    Whole batches are counted at once; when too many counters are in use, all give up as much as
    the first one beyond the limit holds.
    """
    held: dict[bytes, int] = {}
    for batch in batches:
        for digest, count in zip(*(x.to_pylist() for x in pc.value_counts(batch.column(0)).flatten())):
            held[digest] = held.get(digest, 0) + count
        if len(held) > counters:
            given_up = int(np.partition(np.fromiter(held.values(), np.int64), -counters - 1)[-counters - 1])
            held = {digest: count - given_up for digest, count in held.items() if count > given_up}
    yield pa.RecordBatch.from_pydict({"digest": pa.array(list(held), pa.binary()),
                                      "least": pa.array(list(held.values()), pa.int64())})


def frequent_winners(digests: DataFrame, rank: Column, counters: int = COUNTERS) -> DataFrame:
    """Exact count and winner (the largest ``rank``) of the most frequent digests.

    At most ``counters`` rows; every digest with more than 2/``counters`` of all rows is among them.
    """
    candidates = digests.select("digest").mapInArrow(
        lambda batches: summarize(batches, counters), "digest binary, least long"
    ).groupBy("digest").agg(F.sum("least").alias("least")).orderBy(F.desc("least"), "digest").limit(counters)
    return digests.join(F.broadcast(candidates.select("digest")), "digest").groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(rank).alias("winner"))


def label_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the
    row with the largest doc_id stays, and exactly one of them if that id is repeated; a null id is
    the smallest. Other columns are not read.
    """
    digests = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                      normalized_digest("text").alias("digest")), "digests")
    rank = F.struct("doc_id", "row")
    winners = stored(frequent_winners(digests, rank, counters), "frequent-digests")
    settled = digests.join(F.broadcast(winners), "digest")
    of_text = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").withColumns(
        {"group_size": F.count("*").over(of_text), "winner": F.max(rank).over(of_text)})
    return settled.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("winner.row") == F.col("row")).alias("kept"),
        "digest")


def drop_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents without exact copies, all columns kept; which copy stays is as in ``label_copies``."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", normalized_digest("text").alias("digest"))
    digests = stored(rows.select("doc_id", "digest"), "digests")
    winners = stored(frequent_winners(digests, F.struct("doc_id"), counters), "frequent-digests")
    left = rows.join(F.broadcast(winners.select("digest", "winner")), "digest", "left").filter(
        F.col("winner").isNull() | F.col("doc_id").eqNullSafe(F.col("winner.doc_id")))
    order = Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    return left.withColumn("place", F.row_number().over(order)).filter("place = 1").select("document.*")
