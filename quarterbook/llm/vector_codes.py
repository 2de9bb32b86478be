"""Short codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

Vectors become integers and are kept in chunks. For each part position a chunk holds its points along a
Hilbert curve, cut into flat blocks with their bounding box and sums. A round compares distances to
whole boxes first: entries that cannot be nearest anywhere in a block drop out, blocks with one entry
left are counted by their sums alone, and small matrix products decide for the rest. All sums and
distances are exact, so the codes don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from quarterbook.llm.storage import stored
from quarterbook.llm.whitening import usable

#: Steps that a component of one is divided into.
SCALE = 1024
#: Components must be smaller than this, so that squared distances stay exact in 64 bits.
LARGEST = 100_000
#: Points of a block, and components of a chunk.
BLOCK, CHUNK_VALUES = 64, 1 << 20


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of integer points along a Hilbert curve through their bounding box.

    The curve runs through as many leading dimensions and bits of each as a 64-bit number holds.
    """
    points = points[:, :64]
    dimensions = points.shape[1]
    bits = min(64 // dimensions, 16)
    low = points.min(0)
    x = ((points - low) * ((1 << bits) - 1) // max(int((points - low).max()), 1)).T.astype(np.uint64)
    one = np.uint64(1)
    for bit in (np.uint64(b) for b in range(bits - 1, 0, -1)):  # undo the turns of each level, from the coarsest
        below = (one << bit) - one
        for k in range(dimensions):
            turned = (x[k] >> bit & one).astype(bool)
            swap = np.where(turned, np.uint64(0), (x[0] ^ x[k]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[k] ^= swap
    for k in range(1, dimensions):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for bit in (np.uint64(b) for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] >> bit & one, (one << bit) - one, np.uint64(0))
    key = np.zeros_like(x[0])
    for bit in (np.uint64(b) for b in range(bits - 1, -1, -1)):
        for k in range(dimensions):
            key = key << one | (x[k] ^ flip) >> bit & one
    return np.argsort(key, kind="stable")


def exact_numbers(values: np.ndarray) -> np.ndarray:
    """Integers as doubles where every distance between them is exact in a double, which is faster."""
    largest = int(np.abs(values).max(initial=0)) + 1
    return values.astype(np.float64 if 8 * values.shape[-1] * largest ** 2 < 1 << 53 else np.int64)


class Blocks:
    """The points of one part position in flat blocks; the last block repeats its last point to be full."""

    #: Stored as flat little-endian numbers; components stay below 2^31.
    FIELDS = {"order": "<i4", "points": "<i4", "low": "<i4", "high": "<i4", "sums": "<i8"}

    def __init__(self, dimensions: int, fields: dict[str, bytes]):
        order, points, low, high, sums = (np.frombuffer(fields[name], kind) for name, kind in self.FIELDS.items())
        self.order = order
        self.points = exact_numbers(points.reshape(-1, BLOCK, dimensions))
        self.low, self.high, self.sums = (x.reshape(-1, dimensions).astype(self.points.dtype) for x in (low, high, sums))
        self.sizes = np.full(len(self.points), BLOCK)
        self.sizes[-1] -= BLOCK * len(self.points) - len(order)

    @classmethod
    def pack(cls, points: np.ndarray) -> dict[str, bytes]:
        """The stored form of the blocks of an integer matrix with at least one row."""
        order = hilbert_order(points)
        filled = np.minimum(np.arange(-(-len(points) // BLOCK) * BLOCK), len(points) - 1)
        blocks = points[order][filled].reshape(-1, BLOCK, points.shape[1])
        sums = blocks.sum(1)
        sums[-1] -= blocks[-1, -1] * (len(filled) - len(points))
        fields = (order, blocks, blocks.min(1), blocks.max(1), sums)
        return {name: field.astype(kind).tobytes() for (name, kind), field in zip(cls.FIELDS.items(), fields)}

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries may be the nearest of some point in each block.

        An entry drops out when the one nearest to the middle of the box is strictly nearer to every
        point of the box. The difference of two squared distances is linear, so a corner decides.
        """
        norms = (entries * entries).sum(1)
        centre, width = self.low + self.high, self.high - self.low  # twice the middle, twice the half width
        scores = norms - centre @ entries.T
        near = scores.argmin(1)
        reach = (np.abs(entries - entries[near][:, None]) @ width[:, :, None])[:, :, 0]
        return scores - scores[np.arange(len(near)), near][:, None] <= reach

    def nearest(self, entries: np.ndarray, lists: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry (the first of equal ones) and squared distance of every point in the given blocks."""
        best, distance = np.zeros((2, len(blocks), BLOCK), np.int64)
        norms = (entries * entries).sum(1)
        counts = lists[blocks].sum(1)
        widths = np.minimum(1 << np.ceil(np.log2(counts)).astype(int), len(entries))
        for width in np.unique(widths):
            of_width = np.flatnonzero(widths == width)
            # Listed entries come first and in order; those that fill up the list are farther from every point.
            listed = np.argsort(~lists[blocks[of_width]], axis=1, kind="stable")[:, :width]
            points = self.points[blocks[of_width]]
            scores = norms[listed][:, None] - 2 * (points @ entries[listed].transpose(0, 2, 1))
            first = scores.argmin(2)
            best[of_width] = np.take_along_axis(listed, first, 1)
            distance[of_width] = np.take_along_axis(scores, first[:, :, None], 2)[:, :, 0] + (points * points).sum(2)
        return best, distance


def entry_sums(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the number and the sums of the points nearest to it."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    lists = blocks.shortlists(entries)
    alone = lists.sum(1) == 1
    np.add.at(counts, lists[alone].argmax(1), blocks.sizes[alone])
    np.add.at(sums, lists[alone].argmax(1), blocks.sums[alone].astype(np.int64))

    mixed = np.flatnonzero(~alone)
    real = np.arange(BLOCK) < blocks.sizes[mixed][:, None]
    best = blocks.nearest(entries, lists, mixed)[0][real]
    points = blocks.points[mixed][real]
    counts += np.bincount(best, minlength=len(entries))
    for k in range(entries.shape[1]):  # sums over one chunk are exact in doubles
        sums[:, k] += np.bincount(best, points[:, k], len(entries)).astype(np.int64)
    return counts, sums


def chunks(embeddings: DataFrame, parts: int) -> DataFrame:
    """The usable embeddings in chunks: rows (the other columns) and the blocks of every part position."""
    rows = embeddings.filter(usable(F.col("embedding"))).select(
        F.struct(*(c for c in embeddings.columns if c != "embedding")).alias("row"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("steps"))

    kind = pa.list_(pa.struct([(name, pa.binary()) for name in Blocks.FIELDS]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("steps").flatten().to_numpy().reshape(len(batch), parts, -1)
            if np.abs(vectors).max() >= LARGEST * SCALE:
                raise ValueError(f"components must be smaller than {LARGEST}")
            size = max(BLOCK, CHUNK_VALUES // vectors[0].size)
            for start in range(0, len(batch), size):
                part = batch.column("row").slice(start, size)
                blocks = [Blocks.pack(vectors[start:start + size, k]) for k in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([part])),
                     pa.array([vectors.shape[2]], pa.int32()), pa.array([blocks], kind)], names=["rows", "dimensions", "parts"])

    fields = StructType([StructField(name, BinaryType()) for name in Blocks.FIELDS])
    schema = StructType().add("rows", ArrayType(rows.schema["row"].dataType)).add("dimensions", IntegerType())
    return rows.mapInArrow(build, schema.add("parts", ArrayType(fields)))


def first_entries(embeddings: DataFrame, parts: int, entries: int) -> np.ndarray:
    """Codebooks to start from: the parts of the usable embeddings with the smallest ``vec_id``."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    first = embeddings.filter(usable(F.col("embedding"))).select("vec_id", steps.alias("steps")).orderBy(
        F.asc_nulls_last("vec_id"), "steps").limit(entries).collect()  # ``entries`` rows at most
    vectors = np.array([row["steps"] for row in first], np.int64)
    return vectors.reshape(len(first), parts, -1 if len(first) else 0).transpose(1, 0, 2)


def refined(stored_chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for dimensions, parts in zip(batch.column("dimensions"), batch.column("parts")):
                for k, fields in enumerate(parts.as_py()):
                    more = entry_sums(Blocks(dimensions.as_py(), fields), exact_numbers(codebooks[k]))
                    counts[k] += more[0]
                    sums[k] += more[1]
        used = np.flatnonzero(counts)
        cells = np.concatenate([counts.ravel()[used][:, None], sums.reshape(-1, sums.shape[2])[used]], 1)
        entry, at = np.repeat(used, cells.shape[1]), np.tile(np.arange(cells.shape[1]), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(at), pa.array(cells.ravel())], names=["entry", "at", "total"])

    totals = stored_chunks.select("dimensions", "parts").mapInArrow(add_up, "entry long, at long, total long").groupBy("entry", "at").agg(
        F.sum("total").alias("total")).toPandas()  # as many rows as the codebooks have numbers, and one more an entry
    cells = np.zeros((codebooks.shape[0] * codebooks.shape[1], codebooks.shape[2] + 1), np.int64)
    cells[totals["entry"], totals["at"]] = totals["total"]
    counts, sums = cells[:, :1], cells[:, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.reshape(sums.shape)).reshape(codebooks.shape)


def encoded(stored_chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The code and error of every embedding in the chunks: row, code, error."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, dimensions, parts in zip(*batch.columns):
                codes, error = np.zeros((len(rows), len(codebooks)), np.uint8), np.zeros(len(rows), np.int64)
                for k, fields in enumerate(parts.as_py()):
                    blocks, entries = Blocks(dimensions.as_py(), fields), exact_numbers(codebooks[k])
                    best, distance = blocks.nearest(entries, blocks.shortlists(entries), np.arange(len(blocks.points)))
                    codes[blocks.order, k] = best.ravel()[:len(rows)]
                    error[blocks.order] += distance.ravel()[:len(rows)]
                digits, width = codes.tobytes().hex(), 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([digits[k:k + width] for k in range(0, len(digits), width)]), pa.array(error)],
                    names=["row", "code", "error"])

    row = stored_chunks.schema["rows"].dataType.elementType
    return stored_chunks.mapInArrow(assign, StructType().add("row", row).add("code", StringType()).add("error", LongType()))


def compress_embeddings(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all embeddings, and the codebooks as integers (parts x entries x dimensions of a part).

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers). Rows where the embedding is
    null or empty, or holds null, NaN or infinity, are left out; all others must have the same length,
    a multiple of ``parts``. Columns: row (all columns but the embedding, as a struct), code (two
    hexadecimal digits for each part's entry) and error (the squared distance in steps of 1/1024).
    Codebooks start from the smallest ids, at most 256, and are refined ``rounds`` times on all rows.
    Of equally near entries the first counts. Repeated rows and null ids are coded like any other.
    """
    codebooks = first_entries(embeddings, parts, entries)
    blocks = stored(chunks(embeddings, parts), "embedding-blocks")
    for _ in range(rounds if codebooks.size else 0):
        codebooks = refined(blocks, codebooks)
    return encoded(blocks, codebooks), codebooks
