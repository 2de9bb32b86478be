"""Runnable jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.llm import (
    bpe, decontamination, exact_dedup, language_model, near_duplicates, packing, personal_data, quality, secrets, sharding,
    toxicity, vector_codes, whitening)
from quarterbook.llm.storage import stored
from quarterbook.sources.tables import read_table


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    return personal_data.personal_data_report(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    return secrets.secrets_report(secrets.find_secrets(read_table(spark, folder, "documents")))


def token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Size and digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is the path of a byte-level BPE definition, by default byte_bpe_50k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), definition)
    return encoded.select(
        "document.doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    labels = exact_dedup.label_copies(read_table(spark, folder, "documents"))
    return labels.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model and a log-bilinear model."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that every document holds."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.group_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "class_size", "n_links", F.col("first").alias("kept"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Where every piece of every document lies in full training sequences of at most 2,048 tokens.

    ``tokenizer`` is as in ``token_ids``; ``end_id`` follows every document.
    """
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), definition, end_id)
    return pieces.select("document.doc_id", "start", "length", F.col("tokens_crc32").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "size", "step")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding; a deviation beyond 64 bits is null."""
    whitened = whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))
    return whitened.select("row.vec_id", "component", F.col("fitted").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                           "whitened", "explained", "identity_error")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the errors of each embedding and of each label."""
    coded, codebooks = vector_codes.compress_embeddings(read_table(spark, folder, "embeddings"))
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "embedding-codes")
    of_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, coded["label"].eqNullSafe(of_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
