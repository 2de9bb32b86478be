"""Token sequences for training, packed from whole corpora in windows of several lengths.

Documents are routed to tiers by size: a tier's window is the shortest power of two that holds the
document. Longer tiers are packed first, and the gaps of their windows are filled from the shorter
tiers, so most documents stay whole and every window ends exactly full. Windows of one length follow
each other and are dealt into step groups with the same number of tokens.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from quarterbook.llm.bpe import byte_letters

#: Words as byte-level vocabularies of this family split them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The longest window, and the shortest one that documents are routed to.
WINDOW, SHORTEST = 2048, 256
#: Tokens that are packed together; also the most that a task holds beside its longest document.
BUFFER_TOKENS = 1 << 21
#: Tokens of a step group, a multiple of the longest window.
STEP_TOKENS = 1 << 16

Piece = tuple[int, int, int]  # document, start and end in its tokens


def pack(lengths: list[int], window: int = WINDOW, shortest: int = SHORTEST) -> list[tuple[int, list[Piece]]]:
    """Sequences of documents with the given numbers of tokens: (size, pieces), longest first.

    Every token is in one piece. A sequence is exactly full, its size a power of two up to
    ``window``; both arguments are powers of two. Sizes under ``shortest`` occur only in the last
    sequences, which hold what is left when no document can fill a window.
    """
    tiers: list[deque[Piece]] = [deque() for _ in range(window.bit_length())]
    packed: list[tuple[int, list[Piece]]] = []

    def route(document: int, start: int, end: int) -> None:
        if end > start:
            tiers[(end - start - 1).bit_length()].append((document, start, end))

    def tier_for(gap: int) -> int | None:
        """The largest tier that surely fits the gap, else the smallest one that must be cut."""
        fits = gap.bit_length() - 1
        return next((k for k in (*range(fits, -1, -1), *range(fits + 1, len(tiers))) if tiers[k]), None)

    for document, length in enumerate(lengths):
        whole = length // window * window
        packed += [(window, [(document, start, start + window)]) for start in range(0, whole, window)]
        route(document, whole, length)

    while (top := tier_for(window)) is not None:
        size = gap = max(1 << top, shortest)
        pieces = []
        while gap and (tier := tier_for(gap)) is not None:
            document, start, end = tiers[tier].popleft()
            cut = min(end, start + gap)
            pieces.append((document, start, cut))
            route(document, cut, end)
            gap -= cut - start
        packed += [(size, pieces)] if not gap else _binary_sequences(pieces, size - gap)
    return packed


def _binary_sequences(pieces: list[Piece], total: int) -> list[tuple[int, list[Piece]]]:
    """Cut pieces into full sequences whose sizes are the binary digits of their total."""
    out, left = [], deque(pieces)
    for size in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        sequence, gap = [], size
        while gap:
            document, start, end = left.popleft()
            cut = min(end, start + gap)
            sequence.append((document, start, cut))
            if cut < end:
                left.appendleft((document, cut, end))
            gap -= cut - start
        out.append((size, sequence))
    return out


def read_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level BPE vocabulary (tokenizers JSON) whose ids follow the merge order.

    The fast encoder gives up on a million white-space characters in a row; the tokenizers library
    then takes the text.
    """
    parsed = json.loads(definition)
    patient = tokenizers.Tokenizer.from_str(definition)
    to_byte = {letter: b for b, letter in enumerate(byte_letters())}
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(patient.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pack_documents(documents: DataFrame, definition: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pack whole texts into full sequences of at most ``window`` tokens; one row per piece.

    ``end_id`` follows every document. Columns: document (all columns but the text, as a struct),
    start, length, doc_tokens, tokens_crc32 (of the ids as little-endian 32-bit numbers), sequence_id,
    offset, size (of the sequence) and step. A null or empty text is its end token alone. Repeated
    rows and null ids are packed like any other. Tasks pack their own documents in buffers of about
    ``BUFFER_TOKENS`` tokens and shuffle nothing; all but the last step of a buffer hold
    ``STEP_TOKENS`` tokens.
    """
    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = read_encoder(definition)
        sequence = step = TaskContext.get().partitionId() << 40  # room for 2^40 of either in a task
        for rows, tokens in buffers(batches, encode):
            columns: list[list[int]] = [[] for _ in range(9)]
            filled = 0
            for size, pieces in pack([len(ids) for ids in tokens], window):
                offset = 0
                for document, start, end in pieces:
                    ids = tokens[document]
                    piece = (document, start, end - start, len(ids), zlib.crc32(ids[start:end]), sequence, offset, size,
                             step + filled // STEP_TOKENS)
                    for column, value in zip(columns, piece):
                        column.append(value)
                    offset += end - start
                sequence, filled = sequence + 1, filled + size
            step += -(-filled // STEP_TOKENS)
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([rows.take(arrays[0]), *arrays[1:]], names=schema.names)

    def buffers(batches: Iterator[pa.RecordBatch], encode: Callable[[str], np.ndarray]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        rows, tokens, held = [], [], 0
        for batch in batches:
            first = 0
            for k, text in enumerate(batch.column("text"), 1):
                tokens.append(np.append(encode(text.as_py() or ""), end_id).astype("<u4"))
                held += len(tokens[-1])
                if held >= BUFFER_TOKENS:
                    yield pa.concat_arrays([*rows, batch.column("document").slice(first, k - first)]), tokens
                    rows, tokens, held, first = [], [], 0, k
            rows.append(batch.column("document").slice(first))
        if tokens:
            yield pa.concat_arrays(rows), tokens

    rows = documents.select(F.struct(*(c for c in documents.columns if c != "text")).alias("document"), "text")
    schema = StructType([rows.schema["document"]])
    for name in ("start", "length", "doc_tokens", "tokens_crc32", "sequence_id", "offset"):
        schema = schema.add(name, LongType())
    schema = schema.add("size", IntegerType()).add("step", LongType())
    return rows.mapInArrow(sequences, schema)
