"""Toxicity scores from a convolutional text classifier.

A word's vector is the mean of hashed embeddings of the word and of its first letters, so stems
count as well as words. Filters over one, two and three words are max-pooled in windows of 64
words; a text's features are the means over its windows, so a long text is toxic when much of it
is, not when one word happens to look so. The network is trained in numpy on a bounded sample.
Each language has its own threshold, found on texts kept from training; the language is guessed
from function words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.training import held_out, labelled_sample, sigmoid
from quarterbook.llm.words import Words, blocks, text_bytes

#: Training documents of each class at most.
SAMPLE = 3000
BUCKETS, DIMENSIONS, FILTERS, WIDTHS, WINDOW = 1 << 16, 16, 16, (1, 2, 3), 64
#: Bytes of the word beginnings that are embedded too, and least training texts of an embedding.
STEMS, LEAST_TEXTS = (4, 6), 4
EPOCHS, RATE, TRAIN_BLOCK, SCORE_BLOCK = 8, 0.1, 1 << 17, 1 << 19
#: The score at which a text is called toxic.
DECISION = 0.7

FUNCTION_WORDS = {
    "en": "the of and to in is that for it with was",
    "fr": "le la les des et du un une dans que pour",
    "de": "der die das und ist mit nicht ein von zu",
    "es": "el los las que del una con por para y",
}


@dataclass
class Windows:
    """Embedding buckets [window, word, part] of a block of texts, 0 where a window has no word."""

    buckets: np.ndarray
    text: np.ndarray  # of each window
    texts: int
    language: np.ndarray  # of each text; the number of languages when no function word occurs


def _function_hashes() -> tuple[np.ndarray, np.ndarray]:
    hashes, languages = [], []
    for k, words in enumerate(FUNCTION_WORDS.values()):
        data, offsets = text_bytes(pa.array([words]))
        found = Words(data, offsets).hashes
        hashes.append(found)
        languages.append(np.full(len(found), k))
    hashes, languages = np.concatenate(hashes), np.concatenate(languages)
    order = np.argsort(hashes)
    return hashes[order], languages[order]


FUNCTION_HASHES, FUNCTION_LANGUAGES = _function_hashes()


def windows(texts: pa.Array, limit: int) -> Iterator[Windows]:
    """The texts as blocks of windows; an empty text has one empty window."""
    for _, _, data, offsets in blocks(*text_bytes(texts), limit):
        words = Words(data, offsets)
        count = len(offsets) - 1
        sizes = np.diff(words.bounds)
        per_text = np.maximum(-(-sizes // WINDOW), 1)
        first = np.concatenate([[0], np.cumsum(per_text)])
        of_word = np.repeat(np.arange(count), sizes)
        place = np.arange(len(of_word)) - words.bounds[of_word] + first[of_word] * WINDOW
        buckets = np.zeros((first[-1] * WINDOW, 1 + len(STEMS)), np.int32)
        for k, hashes in enumerate([words.hashes, *(words.prefixes(size) for size in STEMS)]):
            buckets[place, k] = 1 + (hashes + np.uint64(k)) % np.uint64(BUCKETS - 1)
        at = np.minimum(np.searchsorted(FUNCTION_HASHES, words.hashes), len(FUNCTION_HASHES) - 1)
        hit = FUNCTION_HASHES[at] == words.hashes
        languages = len(FUNCTION_WORDS)
        votes = np.bincount(of_word[hit] * languages + FUNCTION_LANGUAGES[at[hit]], minlength=count * languages
                            ).reshape(count, languages)
        yield Windows(buckets.reshape(-1, WINDOW, 1 + len(STEMS)), np.repeat(np.arange(count), per_text), count,
                      np.where(votes.any(1), votes.argmax(1), languages))


@dataclass
class Network:
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(FUNCTION_WORDS) + 1, 0.5))

    @classmethod
    def start(cls, seed: int = 0) -> Network:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32),
                   {w: random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
                   {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                   random.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), np.zeros(1, np.float32))

    def pooled(self, block: Windows) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray]:
        """Filter maxima of every window, where they are, and the words' vectors."""
        vectors = self.embeddings[block.buckets].mean(2)
        maxima, places = [], {}
        for w, filters in self.filters.items():
            reach = WINDOW - w + 1
            found = sum(vectors[:, j:j + reach] @ filters[j] for j in range(w)) + self.offsets[w]
            places[w] = found.argmax(1)
            maxima.append(np.take_along_axis(found, places[w][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(maxima, 1), 0), places, vectors

    def probabilities(self, block: Windows) -> np.ndarray:
        share = 1 / np.bincount(block.text, minlength=block.texts)
        sums = np.bincount(block.text, self.pooled(block)[0] @ self.output, block.texts)
        return sigmoid(sums * share + self.bias)

    def scores(self, block: Windows) -> np.ndarray:
        """Probabilities stretched so that each language's threshold lies at ``DECISION``."""
        p, least = self.probabilities(block), self.thresholds[block.language]
        return np.where(p < least, p / least * DECISION, DECISION + (p - least) / (1 - least) * (1 - DECISION))


class _Adagrad:
    def __init__(self):
        self.squares: dict[int, np.ndarray] = {}

    def __call__(self, weights: np.ndarray, slope: np.ndarray, rows: np.ndarray | None = None) -> None:
        squares = self.squares.setdefault(id(weights), np.full_like(weights, 1e-6))
        at = slice(None) if rows is None else rows
        squares[at] += slope ** 2
        weights[at] -= RATE * slope / np.sqrt(squares[at])


def _step(network: Network, block: Windows, targets: np.ndarray, weights: np.ndarray, trained: np.ndarray,
          update: _Adagrad) -> None:
    maxima, places, vectors = network.pooled(block)
    share = 1 / np.bincount(block.text, minlength=block.texts)
    features = np.zeros((block.texts, maxima.shape[1]), np.float32)
    np.add.at(features, block.text, maxima * share[block.text, None])
    error = (sigmoid(features @ network.output + network.bias) - targets) * weights / block.texts
    back = ((error * share)[block.text, None] * network.output * (maxima > 0)).astype(np.float32)
    rows, slopes, changes = [], [], []
    every = np.arange(len(back))[:, None]
    for k, w in enumerate(WIDTHS):
        own = back[:, k * FILTERS:(k + 1) * FILTERS]
        slope = np.empty_like(network.filters[w])
        for j in range(w):
            at = places[w] + j
            slope[j] = np.einsum("nfd,nf->df", vectors[every, at], own)
            live = own != 0
            part = (own[:, :, None] * network.filters[w][j].T)[live] / block.buckets.shape[2]
            for buckets in np.moveaxis(block.buckets[every, at][live], 1, 0):
                rows.append(buckets)
                slopes.append(part)
        changes += [(network.filters[w], slope), (network.offsets[w], own.sum(0))]
    changes += [(network.output, features.T @ error.astype(np.float32)), (network.bias, error.sum(keepdims=True))]
    rows, slopes = np.concatenate(rows), np.concatenate(slopes)
    found, at = np.unique(rows, return_inverse=True)
    total = np.stack([np.bincount(at, slopes[:, d], len(found)) for d in range(DIMENSIONS)], 1)
    live = trained[found]
    update(network.embeddings, total[live].astype(np.float32), found[live])
    for weight, slope in changes:
        update(weight, slope.astype(np.float32))


def train(texts: pa.Array, toxic: np.ndarray) -> Network:
    """Fit a network; every fourth text only serves to find the thresholds."""
    network, update = Network.start(), _Adagrad()
    calibration = np.arange(len(toxic)) % 4 == 3
    parts = list(windows(texts.filter(pa.array(~calibration)), TRAIN_BLOCK))
    targets, first = toxic[~calibration], np.cumsum([0, *(part.texts for part in parts)])
    seen = np.zeros(BUCKETS, np.int64)
    for part in parts:
        pairs = np.unique(part.text[:, None, None].astype(np.int64) * BUCKETS + part.buckets)
        seen += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
    trained = seen >= LEAST_TEXTS
    trained[0] = False
    network.embeddings[~trained] = 0
    balance = np.where(targets == 1, 0.5 / max(targets.mean(), 1e-3), 0.5 / max(1 - targets.mean(), 1e-3)) if len(targets) else targets
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in random.permutation(len(parts)):
            own = slice(first[k], first[k + 1])
            _step(network, parts[k], targets[own], balance[own], trained, update)

    kept = list(windows(texts.filter(pa.array(calibration)), SCORE_BLOCK))
    if kept:
        p, language = np.concatenate([network.probabilities(b) for b in kept]), np.concatenate([b.language for b in kept])
        overall = _threshold(p, toxic[calibration], 0.5)
        network.thresholds = np.array([_threshold(p[language == k], toxic[calibration][language == k], overall)
                                       for k in range(len(FUNCTION_WORDS) + 1)])
    return network


def _threshold(p: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The probability that best parts the classes, in the middle of the gap; with few examples, ``otherwise``."""
    if min(toxic.sum(), (1 - toxic).sum()) < 10:
        return otherwise
    order = np.argsort(p)
    p, toxic = p[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()  # toxic texts below each cut
    accused = 1 - np.concatenate([[0], np.cumsum(1 - toxic)]) / (1 - toxic).sum()
    cost = missed + 2 * accused
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    edges = np.concatenate([[0.0], p, [1.0]])
    return float(np.clip((edges[best[0]] + edges[best[-1] + 1]) / 2, 0.02, 0.98))


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Toxicity of every text: doc_id, held_out, score, predicted.

    ``labels`` (doc_id, toxic) teach the network, but for the documents held out. A score is made
    from the text alone and lies in 0 to 1; from 0.7 on a text is predicted toxic. Null and empty
    texts get the score of a text without words. Repeated rows and null ids are scored like any
    other; other columns are not read.
    """
    texts = documents.select("doc_id", "text")
    taught = labelled_sample(texts, labels.select("doc_id", "toxic"), "toxic", sample).toArrow()
    network = train(taught["text"].combine_chunks(), taught["toxic"].to_numpy().astype(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.scores(block) for block in windows(batch.column(1), SCORE_BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
