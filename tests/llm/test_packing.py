"""Packing of documents into training sequences. All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from quarterbook.llm import bpe, jobs, packing

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 1


@pytest.mark.parametrize("lengths", [[], [1], [2048], [2049], [300] * 7, [5000, 1, 1, 700], [3] * 1000])
def test_sequences_are_full_and_hold_every_token_once(lengths):
    rng = random.Random(len(lengths))
    for case in (lengths, lengths + [rng.randint(1, 6000) for _ in range(200)]):
        packed = packing.pack(case)
        seen = [0] * len(case)
        for size, pieces in packed:
            assert size <= packing.WINDOW and size & (size - 1) == 0
            assert sum(end - start for _, start, end in pieces) == size
        spans = sorted(piece for _, pieces in packed for piece in pieces)
        for document, start, end in spans:
            assert start == seen[document]
            seen[document] = end
        assert seen == case


def test_long_windows_are_filled_from_shorter_tiers():
    (size, pieces), = packing.pack([1500, 400, 140, 8])
    assert size == 2048 and sorted(pieces) == [(0, 0, 1500), (1, 0, 400), (2, 0, 140), (3, 0, 8)]


def test_pieces_match_the_tokenizers_library(spark):
    texts = ["", None, "one", "one", "<|endoftext|> é😀", "long words and more " * 3000, " " * 1_500_000 + "x"]
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack_documents(documents, bpe.read_definition(DEFINITION), END).collect()

    library = tokenizers.Tokenizer.from_file(DEFINITION)
    tokens = {k: np.array(library.encode(text or "", add_special_tokens=False).ids + [END], "<u4") for k, text, _ in rows}
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = tokens[piece.document.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.tokens_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length])
        of_document[piece.document.doc_id].append((piece.start, piece.length))
        of_sequence[piece.sequence_id].append((piece.offset, piece.length, piece.size, piece.step))
    assert set(of_document) == set(tokens)
    for spans, total in [(spans, len(tokens[k])) for k, spans in of_document.items()] + [
            ([part[:2] for part in parts], parts[0][2]) for parts in of_sequence.values()]:
        reached = 0
        for start, length in sorted(spans):
            assert start == reached
            reached += length
        assert reached == total
    steps = defaultdict(int)
    for parts in of_sequence.values():
        steps[parts[0][3]] += parts[0][2]
    assert max(steps.values()) <= packing.STEP_TOKENS


def test_most_documents_stay_whole(spark, data_root):
    pieces = jobs.packed_sequences(spark, f"{data_root}/sf0.01").toPandas()
    short = pieces[pieces.doc_tokens <= packing.WINDOW]
    assert (short.length == short.doc_tokens).sum() > 0.7 * short.doc_id.nunique()
    assert pieces.groupby("doc_id").length.sum().equals(pieces.groupby("doc_id").doc_tokens.first().rename("length"))


def test_an_empty_table_packs_to_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, bpe.read_definition(DEFINITION), END).count() == 0
