"""Byte-level BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

Each word has a tree whose leaves hold the ranks of its adjacent pairs. The root is the leftmost
pair of lowest rank; a merge changes three leaves, whose ancestors are updated in logarithmic
time, until no pair can merge. The trees of all words that are new in a batch are worked on
together as matrices, long words are merged alone, and a word that was seen before is looked up.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

#: How byte-level vocabularies of this family split a text into words.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NONE = np.iinfo(np.int64).max
#: Texts are encoded in blocks of so many characters, words in matrices of so many cells.
BLOCK_CHARS, CELLS = 1 << 19, 1 << 17
#: Words of more bytes are merged one by one.
LONG_WORD = 1024
#: Words remembered by a task before it starts afresh.
REMEMBERED = 150_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class BytePairTokenizer:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], np.int64)

        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.rank_of: dict[int, int] = {}  # filled when a long word comes
        self.merged_ids = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

        to_byte = {letter: b for b, letter in enumerate(letters)}
        self.token_bytes = {i: bytes(to_byte[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.any_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                         ) if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.known = {token: k for k, token in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special))
        self.sizes = np.ones(len(self.special), np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NONE``; -1 stands for no neighbour."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge_all(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the rows of a matrix of byte ids, padded with -1 to a power of two, as far as they go."""
        words, width = symbols.shape
        ids = np.full((words, width + 1), -1, np.int64)  # the last column stands for no neighbour
        ids[:, :width] = symbols
        following = np.tile(np.append(np.arange(1, width + 1), width), (words, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (words, 1))
        before[:, 0] = width
        place = np.arange(width)

        def leaf(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks == NONE, NONE, ranks * width + at)

        tree = np.full((words, 2 * width), NONE, np.int64)
        tree[:, width:] = leaf(self._ranks(ids[:, :width], ids[:, 1:]), place)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            best = tree[rows, 1]
            rank, at = best // width, best % width
            gone = following[rows, at]
            after, previous = following[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = self.merged_ids[rank], -1
            following[rows, at], before[rows, after] = after, at
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = leaf(self._ranks(ids[rows, at], ids[rows, after]), at)
            first = previous < width
            tree[rows[first], width + previous[first]] = leaf(
                self._ranks(ids[rows[first], previous[first]], ids[rows[first], at[first]]), previous[first])
            for changed in (gone, at, np.where(first, previous, at)):
                node = (width + changed) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
            rows = rows[tree[rows, 1] != NONE]
        return ids[:, :width]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long word's byte ids; the same tree as in ``merge_all``, walked one merge at a time."""
        if not self.rank_of:
            self.rank_of = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        count, merged, rank_of = len(symbols), self.merged_ids.tolist(), self.rank_of
        width, none = 1 << (count - 1).bit_length(), int(NONE)
        ids, following, before = [*symbols, -1], [*range(1, count + 1), count], [count, *range(count)]

        def leaf(at: int) -> int:
            rank = rank_of.get(ids[at] << 32 | ids[following[at]]) if following[at] < count else None
            return none if rank is None else rank * width + at

        tree = [none] * (2 * width)
        tree[width:width + count] = map(leaf, range(count))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = width + at
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    return
                tree[node] = least

        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            after, previous = following[gone], before[at]
            ids[at], ids[gone] = merged[rank], -1
            following[at], before[after] = after, at
            put(gone, none)
            put(at, leaf(at))
            if previous < count:
                put(previous, leaf(previous))
        return [i for i in ids if i >= 0]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        raw = [word.encode() for word in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        ids, order, sizes = [], [], []
        for word in np.flatnonzero(widths > LONG_WORD):
            ids.append(np.array(self.merge_long(self.byte_ids[np.frombuffer(raw[word], np.uint8)].tolist())))
            sizes.append(np.array([len(ids[-1])]))
            order.append(np.array([word]))
        for width in np.unique(widths[widths <= LONG_WORD]):
            members = np.flatnonzero(widths == width)
            step = max(1, CELLS // int(width))
            for k in range(0, len(members), step):
                part = members[k:k + step]
                symbols = np.full((len(part), width), -1, np.int64)
                filled = np.arange(width) < lengths[part][:, None]
                symbols[filled] = self.byte_ids[np.frombuffer(b"".join(raw[w] for w in part), np.uint8)]
                merged = self.merge_all(symbols)
                ids.append(merged[merged >= 0])
                sizes.append((merged >= 0).sum(1))
                order.append(part)
        order, sizes = np.concatenate(order), np.concatenate(sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) + len(self.ids)
        back = np.argsort(order)
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
        self.starts = np.concatenate([self.starts, starts[back]])
        self.sizes = np.concatenate([self.sizes, sizes[back]])

    def _words(self, text: str) -> list[str]:
        if self.any_special is None or not self.any_special.search(text):
            return WORD.findall(text)
        out = []
        for part in self.any_special.split(text):
            out += [part] if part in self.special else WORD.findall(part)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's bounds in it."""
        if len(self.known) > REMEMBERED:
            self._forget()
        words, bounds = [], [0]
        for text in texts:
            words += self._words(text)
            bounds.append(len(words))
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[bounds]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> BytePairTokenizer:
    """The process's tokenizer; tasks that follow each other in it share the words it has seen."""
    return BytePairTokenizer(definition)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``BLOCK_CHARS`` characters together, and the first one's place."""
    first, block, chars = 0, [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield first, block
            first, block, chars = first + len(block), [], 0
    if block:
        yield first, block


def read_definition(path: str) -> str:
    """The tokenizer's JSON, read where the job is defined and sent to the tasks with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenize(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids of whole texts: document (all columns but the text, as a struct), tokens, decoded, lossless.

    ``decoded`` is the text made from the ids again, ``lossless`` whether it is the original. Special
    tokens of the vocabulary that occur in a text are encoded as such; none are added. A null or
    empty text has no tokens and decodes to the empty text. Rows keep their number and order.
    """
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        for batch in batches:
            for first, texts in _blocks(batch.column("text")):
                ids, bounds = tokenizer.encode(texts)
                decoded = [tokenizer.decode(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                     pa.array(decoded, pa.string()), pa.array([a == b for a, b in zip(texts, decoded)], pa.bool_())],
                    names=["document", "tokens", "decoded", "lossless"])

    rows = documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("document"), "text")
    schema = StructType([rows.schema["document"]]).add("tokens", ArrayType(IntegerType())).add("decoded", StringType()).add(
        "lossless", BooleanType())
    return rows.mapInArrow(encode_blocks, schema)
