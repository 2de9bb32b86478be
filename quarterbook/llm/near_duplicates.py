"""Near-duplicate documents by an n-gram Jaccard join over a MinHash LSH forest.

A text's set is its runs of five words. The forest has many tries, each over its own MinHash
values; sorting a trie puts similar texts next to each other. Texts that share a prefix are
candidates, and the prefix is shortened until pairs at the least similarity are found with the
target recall. Candidates are verified on the whole sets, and verified links make the classes.

Neighbours in the sorted tries are verified first, which joins most of a class with few pairs. Where
different classes still share a prefix, sketches tell which of them may be linked. All texts of such
classes are then compared on their whole sets, block by block. A block returns how many links each
text has and just enough of them to keep linked texts together, so no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.storage import bitmap, in_bitmap, stored, text_key, whole_text
from quarterbook.llm.words import Words, blocks, mixed, shingles, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH, RECALL = 24, 8, 0.999
#: Texts of different classes may be linked when so many of their MinHash values agree: 3.5 standard
#: deviations below what is expected at the least similarity.
DEVIATIONS = 3.5
#: Texts, and word runs, that a block of a large group holds at most on average.
BLOCK_TEXTS, BLOCK_RUNS = 512, 1 << 20

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, (TREES, DEPTH), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def matched_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix that still finds pairs of the given similarity with the target recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity ** depth) ** TREES < recall:
        depth -= 1
    return depth


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, ascending, and each text's bounds in them.

    A text of fewer than five words has one run, all its words; so every text has at least one.
    """
    words = Words(data, offsets)
    sizes = np.diff(words.bounds)
    padded = np.concatenate([[0], np.cumsum(np.maximum(sizes, SHINGLE_WORDS))])
    hashes = np.zeros(padded[-1], np.uint64)
    hashes[np.arange(len(words.hashes)) + np.repeat(padded[:-1] - words.bounds[:-1], sizes)] = words.hashes
    runs, ends = shingles(hashes, padded, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(sizes)), np.diff(ends))
    order = np.lexsort((runs, text))
    runs = runs[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[first], np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(sizes)))])


def set_keys(runs: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Sixteen bytes that identify each set."""
    halves = [np.add.reduceat(mixed(runs ^ np.uint64(k)), bounds[:-1]) for k in (1, 2)]
    return pa.array([row.tobytes() for row in np.stack(halves, 1)], pa.binary())


def forest_rows(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Per text the key of its set, its place in every trie (the matched prefix and what follows it),
    and a sketch with one byte of each MinHash value."""
    for batch in batches:
        keys, nodes, rests, sketches = [], [], [], []
        for _, _, data, offsets in blocks(*text_bytes(batch.column(1))):
            runs, bounds = shingle_sets(data, offsets)
            low = (runs >> np.uint64(32)).astype(np.uint32)
            values = np.stack([np.minimum.reduceat(low * factor, bounds[:-1]) for factor in _FACTORS.ravel()], 1
                              ).reshape(-1, TREES, DEPTH).astype(np.uint64)
            node = np.broadcast_to(np.arange(TREES, dtype=np.uint64), values.shape[:2])
            for k in range(depth):
                node = mixed(node * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            rest = np.zeros_like(node)
            for k in range(depth, min(depth + 2, DEPTH)):
                rest = rest << np.uint64(32) | values[:, :, k]
            keys.append(set_keys(runs, bounds))
            nodes.append(node.ravel())
            rests.append(rest.ravel())
            sketches += [row.tobytes() for row in values.astype(np.uint8).reshape(len(values), -1)]
        if keys:
            places = pa.StructArray.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (nodes, rests)],
                                                names=["node", "rest"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.concat_arrays(keys),
                 pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * TREES, pa.int32()), places), pa.array(sketches, pa.binary()),
                 batch.column(2)],
                names=["doc_id", "key", "places", "sketch", "text_key"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows of a sorted partition that share a node; and its first and last row, to
    be paired with those of the partitions around it (``b`` is null there)."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        edge = batch.slice(0, 1) if last is None else None
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        node = rows["node"].to_numpy()
        same = np.flatnonzero(node[1:] == node[:-1])
        key = rows["key"].combine_chunks()
        yield _pairs(node[same], key.take(pa.array(same)), key.take(pa.array(same + 1)), part, 0)
        if edge is not None:
            yield _pairs(edge["node"].to_numpy(), edge["key"], None, part, 0)
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield _pairs(last["node"].to_numpy(), last["key"], None, part, 1)


def _pairs(node: np.ndarray, a: pa.Array, b: pa.Array | None, part: int, end: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(node), a.cast(pa.binary()), pa.nulls(len(a), pa.binary()) if b is None else b.cast(pa.binary()),
        pa.array(np.full(len(a), part * 2 + end), pa.int64())], names=["node", "a", "b", "edge"])


def trie_neighbours(forest: DataFrame) -> DataFrame:
    """Sets that are neighbours in a sorted trie and share the matched prefix: node, a, b."""
    places = forest.dropDuplicates(["key"]).select("key", F.explode("places").alias("p")).select("p.node", "p.rest", "key")
    found = stored(stored(places, "tries").repartitionByRange("node", "rest", "key").sortWithinPartitions(
        "node", "rest", "key").mapInArrow(neighbours, "node long, a binary, b binary, edge long"), "trie-neighbours")
    edges = found.filter(F.col("b").isNull())  # two rows for each partition
    across = Window.orderBy("edge")
    met = edges.withColumns({"b": F.lead("a").over(across), "next": F.lead("node").over(across)}).filter("node = next")
    return found.filter(F.col("b").isNotNull()).select("node", "a", "b").unionByName(met.select("node", "a", "b")).filter("a != b")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """The distinct pairs, the smaller key as ``a``."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def in_blocks(members: DataFrame, group: str, blocks_needed: Column) -> DataFrame:
    """Spread each group's members over blocks, and send every block to each pair of blocks it is part of.

    Adds ``block``, ``left`` and ``right``. Two members of a group meet in exactly one pair of blocks,
    and no pair of blocks grows with the group. ``blocks_needed`` is an aggregate over the group.
    """
    sizes = members.groupBy(group).agg(F.ceil(blocks_needed).cast("int").alias("n_blocks"))
    spread = members.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("key"), "n_blocks").cast("int"))
    return spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).withColumns(
        {"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "n_blocks")


def joining_links(links: Iterator[tuple[int, np.ndarray]], size: int) -> list[tuple[int, int]]:
    """At most ``size`` - 1 pairs that connect whatever the links (member, its partners) connect."""
    tree, out = np.arange(size), []
    for i, partners in links:
        met = np.setdiff1d(tree[partners], tree[i])  # a tree is named by one of its members
        out += [(i, int(k)) for k in met]
        tree[np.isin(tree, met)] = tree[i]
    return out


def likely_classes(members: pa.Table, least: float) -> pa.Table:
    """Links between classes, in a pair of blocks, of which two texts' sketches agree in enough places."""
    names, root = np.unique(np.array([value.hex() for value in members["root"].to_pylist()]), return_inverse=True)
    sketch = np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint8).reshape(len(root), -1)
    alike = ((root[i], root[i + 1:][np.count_nonzero(sketch[i + 1:] == sketch[i], axis=1) >= least]) for i in range(len(root)))
    joined = joining_links(alike, len(names))
    return pa.table({column: pa.array([bytes.fromhex(names[pair[k]]) for pair in joined], pa.binary()) for k, column in enumerate("ab")})


def links_between_classes(adjacent: DataFrame, classes: DataFrame, forest: DataFrame, similarity: float) -> DataFrame:
    """Roots of different classes that share a prefix and may be linked: a, b.

    ``classes`` (key, root) are those that the neighbours' links make. A prefix that only one class or
    two texts share holds nothing new.
    """
    members = adjacent.select("node", F.explode(F.array("a", "b")).alias("key")).distinct().join(classes, "key", "left").select(
        "node", "key", F.coalesce("root", "key").alias("root"))
    shared = members.groupBy("node").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most")).filter(
        "n > 2 and least != most").select("node")
    compared = stored(members.join(shared, "node"), "shared-prefixes")
    sketches = forest.select("key", "sketch").join(compared.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"])
    values = TREES * DEPTH
    least = values * similarity - DEVIATIONS * (values * similarity * (1 - similarity)) ** 0.5
    return in_blocks(compared.join(sketches, "key"), "node", F.count("*") / BLOCK_TEXTS).groupBy("node", "left", "right").applyInArrow(
        lambda rows: likely_classes(rows, least), "a binary, b binary")


def sets_in(batches: Iterator[pa.RecordBatch], held: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Keys and word runs of the texts whose keys the bitmap lets through; copies in a block only once."""
    for batch in batches:
        for _, _, data, offsets in blocks(*text_bytes(batch.column(0))):
            runs, bounds = shingle_sets(data, offsets)
            keys = set_keys(runs, bounds)
            leading = np.array([int.from_bytes(key.as_py()[:8], "big") for key in keys], np.uint64)
            found = in_bitmap(leading, held)
            found = found[np.sort(np.unique(leading[found], return_index=True)[1])]
            sizes = bounds[found + 1] - bounds[found]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = runs[np.arange(ends[-1]) + np.repeat(bounds[found] - ends[:-1], sizes)]
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(found)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(own.view(np.int64)))],
                names=["key", "runs"])


def word_sets(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The whole sets of word runs of all texts in the pairs: key, runs."""
    leading = F.conv(F.hex(F.substring("key", 1, 8)), 16, -10).cast("long")
    held = bitmap(pairs.select(F.explode(F.array("a", "b")).alias("key")).select(leading))
    return stored(documents.select(whole_text(F.col("text"))).mapInArrow(
        lambda batches: sets_in(batches, held), "key binary, runs array<long>").dropDuplicates(["key"]), "word-runs")


def verified_links(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of sets whose Jaccard similarity, over the whole sets, is high enough: a, b."""
    both = pairs.join(sets.select(F.col("key").alias("a"), F.col("runs").alias("a_runs")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("runs").alias("b_runs")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("a_runs", "b_runs")).alias("shared"),
                         (F.size("a_runs") + F.size("b_runs")).alias("total"))
    return shared.filter(F.col("shared") / (F.col("total") - F.col("shared")) >= similarity).select("a", "b")


def links_in_blocks(members: pa.Table, similarity: float) -> pa.Table:
    """Per set its number of links within a pair of blocks (key, n_links; ``other`` is null), and links
    that connect all linked sets (key, other).

    A pair of different blocks has only the links across them, also when one of the two is empty.
    """
    runs, block = members["runs"].combine_chunks(), members["block"].to_numpy()
    sizes = runs.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(runs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, width = np.zeros((len(sizes), len(sizes)), np.float32), 4096
    for first in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, (first, first + width)))
        held = np.zeros((len(sizes), width), np.float32)
        held[row[part], column[part] - first] = 1
        shared += held @ held.T
    linked = shared >= similarity * (sizes[:, None] + sizes - shared.astype(np.float64)) - 1e-9
    np.fill_diagonal(linked, False)
    if members["left"][0] != members["right"][0]:
        linked &= block[:, None] != block
    joined = np.array(joining_links(((i, np.flatnonzero(partners)) for i, partners in enumerate(linked)), len(linked)),
                      np.int64).reshape(-1, 2)
    keys = members["key"].combine_chunks().cast(pa.binary())
    return pa.table({"key": pa.concat_arrays([keys, keys.take(pa.array(joined[:, 0]))]),
                     "other": pa.concat_arrays([pa.nulls(len(keys), pa.binary()), keys.take(pa.array(joined[:, 1]))]),
                     "n_links": pa.array(np.concatenate([linked.sum(1), np.zeros(len(joined), np.int64)]), pa.int64())})


def compare_groups(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all sets of each group (key, root) on their word runs, with the result of ``links_in_blocks``."""
    members = groups.select("key", "root").unionByName(groups.select(F.col("root").alias("key"), "root")).distinct()
    needed = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.size("runs")) / BLOCK_RUNS)
    return in_blocks(members.join(sets, "key"), "root", needed).groupBy("root", "left", "right").applyInArrow(
        lambda rows: links_in_blocks(rows, similarity), "key binary, other binary, n_links long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of every linked key's component: key, root.

    Alternates two steps that keep the components: each key's larger neighbours, then its smaller
    ones, are linked to the smallest key around it, until every link leads to a root.
    """
    links = stored(links.select(F.greatest("a", "b").alias("key"), F.least("a", "b").alias("root")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("key", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        around = links.unionByName(links.select(F.col("root").alias("key"), F.col("key").alias("root")))
        least = around.groupBy("key").agg(F.min("root").alias("least"))
        larger = around.join(least, "key").filter("root > key").select(
            F.col("root").alias("key"), F.least("least", "key").alias("root")).distinct()
        least = larger.groupBy("key").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "key")
        links = stored(smaller.filter("root != least").select(F.col("root").alias("key"), F.col("least").alias("root")).unionByName(
            least.withColumnRenamed("least", "root")).distinct(), "components")


def find_classes(documents: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Documents with their class (doc_id, text_key, key, class_id, class_size, first), and the number of
    links of each set that has any candidate (key, n_links)."""
    depth = matched_depth(similarity)
    texts = documents.select("doc_id", whole_text(F.col("text")).alias("text"), text_key(F.col("text")).alias("text_key"))
    forest = stored(texts.mapInArrow(
        lambda batches: forest_rows(batches, depth),
        "doc_id long, key binary, places array<struct<node long, rest long>>, sketch binary, text_key binary"), "forest")
    adjacent = trie_neighbours(forest)
    pairs = stored(ordered_pairs(adjacent), "candidates")
    sets = word_sets(documents, pairs)
    near = connected(verified_links(sets, pairs, similarity))
    groups = connected(near.select(F.col("key").alias("a"), F.col("root").alias("b")).unionByName(
        links_between_classes(adjacent, near, forest, similarity)))
    compared = stored(compare_groups(groups, sets, similarity), "links")
    classes = connected(compared.filter(F.col("other").isNotNull()).select(F.col("key").alias("a"), F.col("other").alias("b")))
    placed = stored(forest.select("doc_id", "text_key", "key").join(classes, "key", "left").withColumn(
        "root", F.coalesce("root", "key")), "classes")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sizes = placed.groupBy("root").agg(F.min(rank).alias("first"), F.count("*").alias("class_size"))
    return placed.join(sizes, "root").select(
        "doc_id", "text_key", "key", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("first") == rank).alias("first")
    ), compared.groupBy("key").agg(F.sum("n_links").alias("n_links"))


def group_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Near-duplicate classes: doc_id, class_id, class_size, n_links, first.

    Two texts are linked when their sets of five-word runs have at least the given Jaccard
    similarity; linked texts and all their copies form a class, named by its smallest doc_id.
    ``n_links`` counts all different texts that a text is linked to (copies, which have the same set,
    count once and not for each other), ``first`` marks the document that stands for the class. Case
    (A-Z) and punctuation don't matter. Texts of fewer than five words are alike only when all words
    are; null and empty texts form one class. Repeated rows and null ids are placed like any other.
    """
    placed, links = find_classes(documents, similarity)
    return placed.join(links, "key", "left").select(
        "doc_id", "class_id", "class_size", F.coalesce("n_links", F.lit(0)).alias("n_links"), "first")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each near-duplicate class, all columns kept.

    Rows that repeat both id and text count as one document.
    """
    dropped = stored(find_classes(documents, similarity)[0].filter(~F.col("first")).select(
        F.col("doc_id").alias("dropped_id"), "text_key"), "near-duplicates")
    rows = documents.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("own_key"))
    return rows.join(dropped, (F.col("own_key") == F.col("text_key")) & F.col("document.doc_id").eqNullSafe(F.col("dropped_id")),
                     "left_anti").select("document.*")
