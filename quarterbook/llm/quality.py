"""Document quality by co-training a view of the text and a view of its metadata.

One classifier sees only the text (its characters and repeated words), the other only language,
source and length. In each round both judge unlabelled documents, and what one is sure of becomes
a label for the other. In the end both are calibrated on labelled documents that neither has
learnt from, and their evidence is added up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quarterbook.llm.training import fit_logistic, held_out, labelled_sample, sigmoid
from quarterbook.llm.words import Words, blocks, text_bytes

#: Labelled documents of each class, and unlabelled ones, that training uses at most.
SAMPLE, POOL = 3000, 4000
ROUNDS = 3
#: Calibrated probability from which a judgement is passed on as a label.
SURE = 0.98
#: Documents below this probability of good quality are rejected.
ACCEPTED = 0.5

#: Character classes: each ASCII sign for itself, and letters, capitals, digits, blanks and the rest.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES = np.full(256, len(_SIGNS) + 5)
_CLASSES[_SIGNS] = np.arange(len(_SIGNS))
for _k, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 13, 32), range(128, 256))):
    _CLASSES[list(_members)] = len(_SIGNS) + _k
N_CLASSES = len(_SIGNS) + 6
LANGUAGES, SOURCES, LENGTHS = 16, 64, 8


def content_view(texts: pa.Array) -> np.ndarray:
    """Features of whole texts: shares of character classes, repeated words, word length and size."""
    parts = [np.empty((0, N_CLASSES + 3))]
    for _, _, data, offsets in blocks(*text_bytes(texts)):
        count, sizes = len(offsets) - 1, np.diff(offsets)
        shares = np.bincount(np.repeat(np.arange(count) * N_CLASSES, sizes) + _CLASSES[data], minlength=count * N_CLASSES
                             ).reshape(count, N_CLASSES) / np.maximum(sizes, 1)[:, None]
        words = Words(data, offsets)
        of_word, totals = np.repeat(np.arange(count), np.diff(words.bounds)), np.maximum(np.diff(words.bounds), 1)
        same = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        repeated = np.bincount(of_word[1:][same], minlength=count) / totals
        parts.append(np.column_stack([np.log1p(1000 * shares), np.log1p(1000 * repeated), np.log1p(sizes / totals), np.log1p(sizes)]))
    return np.concatenate(parts)


def metadata_view(language: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Indicators of language, source (both hashed) and the length's order of magnitude; null is a value too."""
    out = np.zeros((len(language), LANGUAGES + SOURCES + LENGTHS))
    rows, first = np.arange(len(out)), 0
    for column, size in ((language, LANGUAGES), (source, SOURCES)):
        codes = column.dictionary_encode().fill_null("") if column.null_count == 0 else column.fill_null("").dictionary_encode()
        hashed = np.array([zlib.crc32(value.encode()) % size for value in codes.dictionary.to_pylist()], np.int64)
        if len(out):
            out[rows, first + hashed[codes.indices.to_numpy(zero_copy_only=False)]] = 1
        first += size
    length = n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    out[rows, first + np.clip(np.log10(np.maximum(length, 1)), 0, LENGTHS - 1).astype(int)] = 1
    return out


def views(documents: pa.StructArray) -> list[np.ndarray]:
    """Both views of documents with text, lang, source and n_chars."""
    return [content_view(documents.field("text")),
            metadata_view(*(documents.field(name) for name in ("lang", "source", "n_chars")))]


@dataclass
class View:
    """A logistic classifier on scaled features, with a calibration of its output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray) -> View:
        mean, scale = features.mean(0), np.maximum(features.std(0), 1e-2)
        return cls(mean, scale, fit_logistic((features - mean) / scale, targets))

    def logit(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -10, 10) @ self.weights[:-1] + self.weights[-1]
        return self.slope * np.clip(z, -15, 15) + self.shift

    def calibrate(self, features: np.ndarray, targets: np.ndarray) -> None:
        self.slope, self.shift = 1.0, 0.0
        slope, shift = fit_logistic(self.logit(features)[:, None], targets)
        self.slope, self.shift = max(float(slope), 0.0), float(shift)


@dataclass
class QualityModel:
    views: list[View]
    prior: float

    def probabilities(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of good quality: by content, by metadata, and by both."""
        content, metadata = (view.logit(x) for view, x in zip(self.views, features))
        return sigmoid(content), sigmoid(metadata), sigmoid(content + metadata - self.prior)


def co_train(labelled: list[np.ndarray], targets: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views; every fourth labelled document only serves to calibrate them."""
    kept = np.arange(len(targets)) % 4 == 3
    if len(np.unique(targets[~kept])) < 2 or len(np.unique(targets[kept])) < 2:
        share = (targets.sum() + 1) / (len(targets) + 2)  # nothing to tell apart: every document gets the share of good ones
        flat = [View(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1), 0.0, float(np.log(share / (1 - share))))
                for x in labelled]
        return QualityModel(flat, flat[0].shift)
    passed_on = [np.full(len(pool[0]), np.nan) for _ in labelled]  # labels that each view gets from the other
    for last in [False] * rounds + [True]:
        fitted = []
        for x, unlabelled, given in zip(labelled, pool, passed_on):
            sure = ~np.isnan(given)
            view = View.fit(np.concatenate([x[~kept], unlabelled[sure]]), np.concatenate([targets[~kept], given[sure]]))
            view.calibrate(x[kept], targets[kept])
            fitted.append(view)
        if not last:
            for k, view in enumerate(fitted):
                p = sigmoid(view.logit(pool[k]))
                passed_on[1 - k] = np.where(p >= SURE, 1.0, np.where(p <= 1 - SURE, 0.0, np.nan))
    share = targets[kept].mean()
    return QualityModel(fitted, float(np.log(share / (1 - share))))


def sampled_views(rows: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views and the quality of sampled documents; tasks make the features, the driver gets no text."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = views(batch.column("document"))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel(), pa.float64()), x.shape[1]).cast(pa.list_(pa.float64()))
                     for x in both]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("quality"), *lists],
                                             names=["order", "quality", "content", "metadata"])

    order = F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id")
    table = rows.select(order.alias("order"), F.col("quality").cast("double").alias("quality"), F.struct("*").alias("document"))
    found = table.mapInArrow(features, StructType([table.schema["order"], table.schema["quality"]]).add(
        "content", ArrayType(DoubleType())).add("metadata", ArrayType(DoubleType()))).orderBy("order").toArrow()
    return ([np.array(found[name].to_pylist()).reshape(len(found), -1) if len(found) else np.empty((0, width))
             for name, width in (("content", N_CLASSES + 3), ("metadata", LANGUAGES + SOURCES + LENGTHS))],
            found["quality"].to_numpy())


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, pool: int = POOL) -> QualityModel:
    """Fit the model to ``sample`` labelled documents of each class and ``pool`` unlabelled ones at most."""
    columns = documents.select("doc_id", "text", "lang", "source", "n_chars")
    known = labelled_sample(columns, labels.select("doc_id", "quality"), "quality", sample)
    ids = columns.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").filter(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool)
    unknown = columns.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"]).withColumn("quality", F.lit(None))
    known_views, quality = sampled_views(known)
    return co_train(known_views, quality, sampled_views(unknown)[0])


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: document (all columns as a struct), content, metadata, probability."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = model.probabilities(views(batch.column("document")))
            yield pa.RecordBatch.from_arrays([batch.column("document"), *(pa.array(p, pa.float64()) for p in judged)],
                                             names=["document", "content", "metadata", "probability"])

    rows = documents.select(F.struct("*").alias("document"))
    schema = StructType([rows.schema["document"]])
    for name in ("content", "metadata", "probability"):
        schema.add(name, DoubleType())
    return rows.mapInArrow(judge, schema)


def score_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, pool: int = POOL) -> DataFrame:
    """Quality of every document: doc_id, held_out, content, metadata, probability, accepted.

    ``labels`` (doc_id, quality) teach the model, but for the documents held out. Null and empty
    texts are judged as texts without characters, null metadata as a value of its own; repeated
    rows and null ids are scored like any other. Without labels of both kinds all are accepted. The model
    learns from ``sample`` labelled documents of each class and ``pool`` unlabelled ones at most.
    """
    model = train(documents, labels, sample, pool)
    return with_quality(documents.select("doc_id", "text", "lang", "source", "n_chars"), model).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "content", "metadata", "probability",
        (F.col("probability") >= ACCEPTED).alias("accepted"))


def drop_poor(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, pool: int = POOL) -> DataFrame:
    """The documents that the quality model accepts, all columns kept.

    Null, empty and repeated rows and the training bounds are treated as in ``score_quality``.
    """
    return with_quality(documents, train(documents, labels, sample, pool)).filter(F.col("probability") >= ACCEPTED).select("document.*")
