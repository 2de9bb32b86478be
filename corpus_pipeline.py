"""The corpus pipeline: quality filter, exact and near deduplication, decontamination, tokenizing.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns the documents
that stay, with the columns of ``documents``; the last returns their tokens. ``folder`` holds the
tables that stages need beside the documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import bpe, decontamination, exact_dedup, near_duplicates, quality
from quarterbook.llm.storage import stored
from quarterbook.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), definition).select(
        "document.*", "tokens", F.size("tokens").alias("n_tokens"), "lossless")


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each stage's result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
