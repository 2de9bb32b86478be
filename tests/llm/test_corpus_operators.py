"""Operators that compare or learn from documents, on small invented rows."""

import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import decontamination, exact_dedup, near_duplicates, quality, sharding, toxicity
from quarterbook.llm.training import held_out

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, document string, key string"
MAKE = random.Random(1)
WORDS = ["".join(MAKE.choice(string.ascii_lowercase) for _ in range(5)) for _ in range(3000)]


def prose(size, make=MAKE):
    return " ".join(make.choice(WORDS) for _ in range(size))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", None if t is None else len(t), "d", "x", "k") for n, (i, t) in enumerate(rows)], SCHEMA)


ODD = [(1, None), (2, ""), (None, "Same Text"), (3, "same text"), (4, "SAME TEXT"), (4, "same text"), (5, "Éa"), (6, "éa"),
       (7, "x" * 100_000), (8, "one two"), (8, "one two"), (9, "One, two!")]


@pytest.mark.parametrize("counters", [1, 4096])
def test_one_copy_of_equal_texts_stays(spark, counters):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups = defaultdict(list)
    for i, text in ODD:
        groups[(text or "").translate(lower)].append(i)
    rank = lambda i: -1 if i is None else i
    rows = exact_dedup.label_copies(documents(spark, ODD), counters).collect()
    assert len(rows) == len(ODD) and sum(r.kept for r in rows) == len(groups)
    assert sorted((rank(r.keep_id), r.group_size) for r in rows if r.kept) == sorted((max(map(rank, g)), len(g)) for g in groups.values())
    left = exact_dedup.drop_copies(documents(spark, ODD), counters)
    assert left.columns == documents(spark, ODD).columns and left.count() == len(groups)


def test_summaries_keep_every_frequent_digest():
    digests = [b"hot"] * 400 + [str(k).encode() for k in range(600)]
    MAKE.shuffle(digests)
    batches = [pa.RecordBatch.from_pydict({"digest": digests[k:k + 50]}) for k in range(0, 1000, 50)]
    (summary,) = exact_dedup.summarize(iter(batches), 4)
    assert b"hot" in summary["digest"].to_pylist() and summary.num_rows <= 4


@pytest.mark.parametrize("set_size", [8, 2048])
def test_shards_are_even_and_never_split_equal_texts(spark, set_size, monkeypatch):
    monkeypatch.setattr(sharding.balanced_groups, "__defaults__", (set_size,))
    rows = ODD[:6] + [(100 + k, prose(MAKE.randint(1, 60))) for k in range(300)]
    placed = sharding.assign_shards(documents(spark, rows), 4).collect()
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in placed:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        texts[r.text_crc32].add(r.shard)
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in rows)
    assert max(sizes.values()) - min(sizes.values()) < 20
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in texts.values())


def changed(text, words, make=MAKE):
    parts = text.split()
    for at in make.sample(range(len(parts)), words):
        parts[at] = "changed"
    return " ".join(parts)


@pytest.mark.parametrize("block", [7, 512])
def test_near_duplicate_classes_and_links_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    base, passage = [prose(200) for _ in range(25)], prose(150)
    family = [f"{passage} {prose(30)}" for _ in range(120)]  # alike, but not enough to be duplicates
    texts = [None, "", "one two", "One two!", "two one"] + base + [changed(t, k % 6) for k, t in enumerate(base)] + [
        changed(base[0], 2) for _ in range(40)] + family + [changed(t, 3) for t in family[:20]]
    runs = []
    for text in texts:
        words = (text or "").lower().replace("!", "").split()
        runs.append(frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))))
    parent, linked = list(range(len(texts))), defaultdict(set)

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
                linked[runs[a]].add(runs[b])
                linked[runs[b]].add(runs[a])
    table = documents(spark, list(enumerate(texts)))
    rows = near_duplicates.group_documents(table).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {
        k: (root(k), len(linked[runs[k]] - {runs[k]})) for k in range(len(texts))}
    left = near_duplicates.drop_near_duplicates(table)
    assert left.columns == table.columns and {r.doc_id for r in left.collect()} == {root(k) for k in range(len(texts))}


def test_links_of_few_long_texts_count_once_when_blocks_stay_empty(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", 300)  # each two texts of 300 runs are spread over two blocks
    pairs = [(f"a{k}".encode(), f"b{k}".encode()) for k in range(12)]
    groups = spark.createDataFrame([(b, a) for a, b in pairs], "key binary, root binary")
    sets = spark.createDataFrame([(key, list(range(at, at + 300))) for pair in pairs for at, key in enumerate(pair)], "key binary, runs array<long>")
    links = near_duplicates.compare_groups(groups, sets, 0.8).groupBy("key").sum("n_links").collect()
    assert {bytes(key): n for key, n in links} == {key: 1 for pair in pairs for key in pair}


def test_passages_are_found_in_any_order_and_clean_documents_stay(spark):
    item = prose(40).split()
    halves = " ".join(item[20:]), " ".join(item[:20])
    texts = [None, "", f"{prose(30)} {' '.join(item)} {prose(30)}", f"{halves[0].upper()}. {prose(9)} {halves[1]}",
             " ".join(item[:15]), prose(300), " ".join(MAKE.sample(item, 40))]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_contamination(documents(spark, list(enumerate(texts))), benchmark).collect()}
    assert {k for k in rows if rows[k].contaminated} == {2, 3}
    assert rows[2].items == [5] and rows[2].coverage == rows[3].coverage == 1.0
    left = decontamination.drop_contaminated(documents(spark, list(enumerate(texts))), benchmark)
    assert {r.doc_id for r in left.collect()} == {0, 1, 4, 5, 6} and len(left.columns) == 8


def plain_tiling(document, item, least=5):
    """Words covered when the longest common run of unmarked words is marked again and again."""
    free, item_free, covered = [True] * len(document), [True] * len(item), 0
    for size in range(min(len(document), len(item)), least - 1, -1):
        for i in range(len(document) - size + 1):
            for j in range(len(item) - size + 1):
                if document[i:i + size] == item[j:j + size] and all(free[i:i + size]) and all(item_free[j:j + size]):
                    free[i:i + size] = item_free[j:j + size] = [False] * size
                    covered += size
    return covered


def seed_arrays(words):
    places = np.arange(max(0, len(words) - 4), dtype=np.int32)
    return places, np.array([hash(tuple(words[k:k + 5])) for k in places], np.int64)


def test_tiles_match_a_plain_search():
    make = random.Random(3)
    for case in range(60):
        letters = "ab" if case % 3 == 0 else "abcdefgh"
        item = [make.choice(letters) for _ in range(make.randint(0, 40))]
        cut = make.randint(0, len(item))
        document = [make.choice(letters) for _ in range(10)] + item[cut:] + ["-"] + item[:cut] * (1 + case % 2)
        assert decontamination.tiled_words(seed_arrays(document), seed_arrays(item)) == plain_tiling(document, item)


def test_repeated_words_and_shared_item_ids(spark):
    first, second = prose(24), prose(24)
    template = prose(12)
    rows = [(1, "again " * 1000), (2, first), (3, second), (5, None)] + [(10 + k, f"{template} {prose(150)}") for k in range(300)]
    benchmark = spark.createDataFrame(rows + [(2, second)], "item_id long, text string")
    texts = ["again " * 2000, " ".join(first.split()[:12] + ["-"] + second.split()[:6]), second, template, None]
    got = {r.doc_id: (r.contaminated, r.items) for r in decontamination.find_contamination(documents(spark, list(enumerate(texts))), benchmark).collect()}
    assert got == {0: (True, [1]), 1: (True, [2]), 2: (True, [2, 3]), 3: (False, []), 4: (False, [])}
    index = decontamination.item_index(spark.createDataFrame(
        [(str(k), 100, [(0, 7)] + [(p, 1000 * (k + 1) + p) for p in range(1, 96)], k) for k in range(300)],
        f"item string, words int, seeds {decontamination.SEEDS}, item_id long"), 0.5)
    assert index.filter("seed = 7").count() == 0 and index.select("needed").distinct().collect() == [(9,)]


def test_toxicity_is_learnt_from_labelled_texts_alone(spark):
    make = random.Random(2)
    toxic = {k: int(k % 3 == 0) for k in range(600)}  # the insulting words are invented
    texts = [(k, " ".join(make.choice(WORDS[:300] + ["vilewordone", "vilewordtwo"] * (20 * toxic[k])) for _ in range(60))) for k in toxic]
    labels = spark.createDataFrame([*toxic.items(), (None, 1), (0, None)], "doc_id long, toxic int")
    table = documents(spark, texts + [(None, None), (601, "")])
    rows = toxicity.score_toxicity(table, labels).collect()
    judged = [r for r in rows if r.held_out and r.doc_id in toxic]
    assert len(rows) == 602 and len(judged) > 100
    assert np.mean([r.predicted == toxic[r.doc_id] for r in judged]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_quality_is_learnt_and_poor_documents_go(spark):
    good = {k: int(k % 4 != 0) for k in range(400)}
    texts = [(k, prose(50) if good[k] else " ".join(w + "%%%" for w in prose(50).split())) for k in good]
    labels = spark.createDataFrame([(k, v) for k, v in good.items() if k < 300] + [(None, 0)], "doc_id long, quality int")
    table = documents(spark, texts + [(None, None), (900, "")])
    rows = quality.score_quality(table, labels).collect()
    assert len(rows) == 402 and all(r.accepted == bool(good[r.doc_id]) for r in rows if r.doc_id in good)
    left = quality.drop_poor(table, labels)
    assert left.columns == table.columns and {k for k in good if good[k]} <= {r.doc_id for r in left.collect()}
    assert quality.score_quality(table, labels.filter("quality = 1")).filter("not accepted").count() == 0


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, ODD).filter("doc_id = -1")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for frame in (exact_dedup.label_copies(empty), exact_dedup.drop_copies(empty), sharding.assign_shards(empty),
                  near_duplicates.group_documents(empty), decontamination.find_contamination(empty, benchmark),
                  toxicity.score_toxicity(empty, labels), quality.score_quality(empty, labels)):
        assert frame.count() == 0


def test_held_out_rule(spark):
    ids = spark.range(50)
    assert [r.held for r in ids.select(held_out(ids["id"]).alias("held")).collect()] == [
        zlib.crc32(str(k).encode()) % 3 == 1 for k in range(50)]
