"""Benchmark passages in documents, found by greedy string tiling.

Running hashes of five words are the seeds. A bitmap of the benchmark's seeds, of fixed size, lets
every document drop the seeds that cannot match where it is read; the few others are joined. Pairs of a
text and a benchmark item that share enough seeds for a match are compared: the longest run of matching
words is marked first, found by running hashes over ever longer windows, then the longest among the
words still unmarked, and so on. The share of the item's words that end up marked decides, so a passage
is caught whatever the order of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from quarterbook.llm.storage import bitmap, in_bitmap, stored, text_key, whole_text
from quarterbook.llm.words import Words, blocks, shingles, text_bytes

SEED_WORDS = 5
#: Seeds that more items hold are passed over in the search for pairs, as far as an item can spare them.
COMMON_ITEMS = 100
#: Share of a benchmark item's words that a document must hold.
COVERED = 0.5


def seeds(batches: Iterator[pa.RecordBatch], held: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Per text its key, number of words, and its seeds with their places; with a bitmap, only those in it."""
    for batch in batches:
        words, bounds, places, hashes = [], [np.zeros(1, np.int64)], [], []
        for _, _, data, offsets in blocks(*text_bytes(batch.column(1))):
            found = Words(data, offsets)
            runs, ends = shingles(found.hashes, found.bounds, SEED_WORDS)
            place = np.arange(len(runs)) - np.repeat(ends[:-1], np.diff(ends))
            if held is not None:
                hit = in_bitmap(runs, held)
                runs, place, ends = runs[hit], place[hit], np.searchsorted(hit, ends)
            words.append(np.diff(found.bounds))
            bounds.append(ends[1:] + bounds[-1][-1])
            places.append(place)
            hashes.append(runs)
        if words:
            flat = pa.StructArray.from_arrays([pa.array(np.concatenate(places), pa.int32()),
                                               pa.array(np.concatenate(hashes).view(np.int64))], names=["place", "seed"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(words), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(bounds), pa.int32()), flat), *batch.columns[2:]],
                names=["id", "words", "seeds", *batch.schema.names[2:]])


class Passage:
    """The seeds of a text by place, and which of them may still start a match.

    The hash of a window of seeds comes from sums over the whole text, so any window costs the same.
    """

    BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64
    INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

    def __init__(self, places: np.ndarray, seeds: np.ndarray):
        self.places, self.free = places, np.ones(len(places), bool)
        powers, self.shifts = (np.cumprod(np.full(len(places) + 1, base, np.uint64)) for base in (self.BASE, self.INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seeds.view(np.uint64) * powers[:-1])])
        self._measure()

    def _measure(self) -> None:
        """For every seed the number of free seeds that follow each other from it on."""
        at = np.arange(len(self.places))
        ends = np.ones(len(at), bool)
        ends[:-1] = (np.diff(self.places) != 1) | ~self.free[1:]
        last = np.minimum.accumulate(np.where(ends, at, len(at))[::-1])[::-1]
        self.room = np.where(self.free, last - at + 1, 0)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all free windows of so many seeds."""
        starts = np.flatnonzero(self.room >= size)
        return starts, (self.sums[starts + size] - self.sums[starts]) * self.shifts[starts]

    def mark(self, start: int, size: int) -> None:
        """Take the words of a window; seeds that touch them can match no more."""
        first = self.places[start]
        self.free &= (self.places <= first - SEED_WORDS) | (self.places >= first + size + SEED_WORDS - 1)
        self._measure()


def longest_match(document: Passage, item: Passage) -> tuple[int, int, int] | None:
    """The largest window that both still have (seeds, start in each), the first one of equal size."""
    found, low, high = None, 1, int(min(document.room.max(initial=0), item.room.max(initial=0)))
    size = high  # passages mostly match whole
    while low <= high:
        (starts, hashes), (item_starts, item_hashes) = document.windows(size), item.windows(size)
        _, at, item_at = np.intersect1d(hashes, item_hashes, return_indices=True)
        if len(at):
            first = starts[at].argmin()
            found, low = (size, int(starts[at][first]), int(item_starts[item_at][first])), size + 1
        else:
            high = size - 1
        size = (low + high + 1) // 2
    return found


def tiled_words(document: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray]) -> int:
    """Item words covered by greedy tiling; both sides are given as the places and hashes of their seeds."""
    left, right = (Passage(*(column[np.isin(own[1], other[1])] for column in own)) for own, other in ((document, item), (item, document)))
    covered = 0
    while match := longest_match(left, right):
        size, start, item_start = match
        left.mark(start, size)
        right.mark(item_start, size)
        covered += size + SEED_WORDS - 1
    return covered


def _seed_lists(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    flat, ends = column.flatten(), np.cumsum(column.value_lengths().to_numpy())
    places, hashes = (flat.field(k).to_numpy() for k in (0, 1))
    for start, end in zip([0, *ends[:-1]], ends):
        yield places[start:end], hashes[start:end]


@F.arrow_udf(IntegerType())
def covered_words(documents: pa.Array, items: pa.Array) -> pa.Array:
    return pa.array([tiled_words(*pair) for pair in zip(_seed_lists(documents), _seed_lists(items))], pa.int32())


SEEDS = "array<struct<place int, seed long>>"


def item_index(items: DataFrame, covered: float) -> DataFrame:
    """Seeds to find an item by: seed, item, places (of it in the item) and needed.

    Tiles that cover c words hold at least c / 5 seeds, so a text can only match an item if it shares that
    many of its places. The seeds that most items share are left out while others must match anyway; what
    is left of the number is ``needed``.
    """
    places = items.select("item", "words", F.explode("seeds.seed").alias("seed")).groupBy("item", "words", "seed").agg(
        F.count("*").alias("places"))
    spread = places.groupBy("seed").agg(F.count("*").alias("items"))
    enough = F.greatest(F.lit(1), F.ceil(F.col("words") * covered / SEED_WORDS))
    by_spread = Window.partitionBy("item").orderBy(F.desc("items"), "seed")  # one item's seeds
    ranked = places.join(spread, "seed").withColumn("enough", enough).withColumn(
        "spared", (F.col("items") > COMMON_ITEMS) & (F.sum("places").over(by_spread) < F.col("enough")))
    left = F.col("enough") - F.sum(F.when(F.col("spared"), F.col("places")).otherwise(0)).over(Window.partitionBy("item"))
    return ranked.withColumn("needed", left).filter(~F.col("spared")).select("seed", "item", "places", "needed")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> tuple[DataFrame, DataFrame]:
    """The documents' seeds by text (id, key), and the texts that hold benchmark items: key, items, coverage."""
    item = F.md5(F.concat_ws(" ", F.coalesce(F.col("item_id").cast("string"), F.lit("-")), whole_text(F.col("text"))))
    items = stored(benchmark.select(item.alias("item"), "text", "item_id").dropDuplicates(["item"]).mapInArrow(
        seeds, f"item string, words int, seeds {SEEDS}, item_id long"), "benchmark-seeds")
    held = bitmap(items.select(F.explode("seeds.seed").alias("seed")))
    texts = documents.select("doc_id", whole_text(F.col("text")).alias("text"), text_key(F.col("text")).alias("key"))
    found = stored(texts.mapInArrow(lambda batches: seeds(batches, held), f"id long, words int, seeds {SEEDS}, key binary"), "document-seeds")

    once = stored(found.filter(F.size("seeds") > 0).select("key", "seeds").dropDuplicates(["key"]), "texts-with-seeds")
    shared = once.select("key", F.explode(F.array_distinct("seeds.seed")).alias("seed")).join(
        stored(item_index(items, covered), "benchmark-index"), "seed")
    pairs = shared.groupBy("key", "item").agg(F.sum("places").alias("places"), F.first("needed").alias("needed")).filter(
        F.col("places") >= F.col("needed"))
    compared = pairs.join(once, "key").join(items.select("item", "item_id", "words", F.col("seeds").alias("item_seeds")), "item")
    matched = compared.withColumn("coverage", covered_words("seeds", "item_seeds") / F.col("words")).filter(F.col("coverage") >= covered)
    return found, matched.groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.max("coverage").alias("coverage"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """Benchmark items in every document: doc_id, contaminated, items, coverage.

    ``items`` are the ids of the items of which a document holds at least the share ``covered`` of
    the words in runs of five or more; ``coverage`` is the largest share among them, else 0. Case
    (A-Z) and punctuation don't matter. Items and texts of fewer than five words, null or empty,
    never match. Repeated rows and null ids are judged like any other.
    """
    found, matched = benchmark_matches(documents, benchmark, covered)
    return found.select(F.col("id").alias("doc_id"), "key").join(matched, "key", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"), F.coalesce("coverage", F.lit(0.0)).alias("coverage"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Null and empty texts hold none. Repeated rows are kept or dropped together.
    """
    matched = stored(benchmark_matches(documents, benchmark, covered)[1].select("key"), "contaminated")
    rows = documents.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("key"))
    return rows.join(matched, "key", "left_anti").select("document.*")
