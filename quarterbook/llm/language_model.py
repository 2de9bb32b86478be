"""Text scoring with a log-bilinear neural model in which every repeated word has vectors of its own.

Words are told apart by 64-bit hashes and counted over the whole training text. The most frequent
words are units of the model, the others share units: first by frequency, then by what they stand
next to. A first model predicts a unit from the two before it: linear maps of their vectors add up,
and the product with each unit's vector is its score. On top of it every word of at least ``OWN``
tokens, however many there are, has two vectors fitted to its own neighbours: one changes which unit
follows the word, the other which units it follows itself. All training is noise-contrastive with
the noise taken in expectation, so no data is sampled. Inside a unit the weights of all words and of
one unknown word are summed up for each unit before them, so the probabilities add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.storage import bitmap, in_bitmap, shared, stored
from quarterbook.llm.words import NOT_SPACE, Words, blocks, text_bytes

#: Units: the end of a text, frequent words, classes of the dictionary's other words, and all words beyond.
UNITS, BANDS = 64, 15
END, REST = 0, UNITS - 1
SINGLE = UNITS - BANDS - 1  # units below stand for one word each
END_WORD = 0  # stands for the end among the word hashes
#: The most words of the dictionary that every task holds (23 MB); counts and vectors of the rest are joined.
DICTIONARY = 1 << 18
#: Steps per doubling when counts are binned to find the dictionary's least count.
BINS_PER_DOUBLING = 8
DIMENSIONS, NOISE, STEPS, RATE = 16, 10, 400, 0.05
#: Tokens a word needs for vectors of its own, and how strongly these are drawn to zero.
OWN, PENALTY = 8, 2.0


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_bytes(batch.column(column))
    for first, end, part, at in blocks(data, offsets):
        yield first, end, Words(part, at, NOT_SPACE)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words and ends of each batch of texts: word, n."""
    for batch in batches:
        words = np.concatenate([np.full(batch.num_rows, END_WORD, np.uint64),
                                *(block.hashes for _, _, block in _texts(batch, 0))])
        found, counts = np.unique(words, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "n": counts})


@dataclass
class Vocabulary:
    """The dictionary's words in ascending order with their counts and units, and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    distinct: int
    least: int  # of the counts' steps in the dictionary

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        step = F.floor(F.log2("n") * BINS_PER_DOUBLING)
        least, held = 1 << 62, 0
        for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # 512 rows at most
            held += row["count"]
            if held > DICTIONARY:
                break
            least = row["step"]
        known = counts.filter(step >= least).toPandas()  # at most DICTIONARY rows
        words, n = known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64)
        order = np.argsort(words)
        words, n = words[order], n[order]
        rank = np.empty(len(n), np.int64)
        rank[np.lexsort((words, -n, words != END_WORD))] = np.arange(len(n))
        if not len(words) or words[0] != END_WORD:
            rank += 1
        bands = SINGLE + np.floor(np.log(np.maximum(rank / SINGLE, 1)) / np.log(DICTIONARY / SINGLE + 1) * BANDS).astype(int)
        units = np.where(rank < SINGLE, rank, np.minimum(bands, REST - 1))
        units[(n == 1) & (words != END_WORD)] = REST  # words seen once stand in for those never seen
        return cls(words, n, units, int(totals[0]), int(totals[1]), least)

    def places(self, words: np.ndarray) -> np.ndarray:
        """Places of words in the dictionary; its length for those outside."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))

    def look_up(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of the block with an end after each text, their places and units, and where the ends are."""
        ends = block.bounds[1:] + np.arange(len(block.bounds) - 1)
        tokens = np.full(len(block.hashes) + len(ends), END_WORD, np.uint64)
        inside = np.ones(len(tokens), bool)
        inside[ends] = False
        tokens[inside] = block.hashes
        at = self.places(tokens)
        units = np.append(self.units, REST)[at]
        units[ends] = END
        return tokens, at, units, ends


def contexts(units: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The two units before each token as one number; ends stand before the first token of a text."""
    last = np.concatenate([[END], units[:-1]])
    before = np.concatenate([[END, END], units[:-2]])[:len(units)]
    firsts = np.concatenate([[0], ends[:-1] + 1])
    before[firsts] = END
    return before * UNITS + last


def count_runs(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of three units in a partition's texts: run, n."""
    total = np.zeros(UNITS ** 3, np.int64)
    for batch in batches:
        for _, _, block in _texts(batch, 0):
            _, _, units, ends = vocabulary.look_up(block)
            total += np.bincount(contexts(units, ends) * UNITS + units, minlength=UNITS ** 3)
    runs = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"run": runs, "n": total[runs]})


def count_neighbours(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, beyond: np.ndarray | None
                     ) -> Iterator[pa.RecordBatch]:
    """For each word of a batch that shares its unit, the units after and before all its tokens: word, beside.

    ``beside`` has two bytes a token. Words outside the dictionary count if the bitmap ``beyond`` lets them through.
    """
    for batch in batches:
        words, beside = [np.empty(0, np.uint64)], [np.empty(0, np.uint16)]
        for _, _, block in _texts(batch, 0):
            tokens, at, units, ends = vocabulary.look_up(block)
            chosen = (at < len(vocabulary.words)) & (units >= SINGLE) & (np.append(vocabulary.counts, 0)[at] >= OWN)
            if beyond is not None:
                outside = np.flatnonzero((at == len(vocabulary.words)) & (tokens != END_WORD))
                chosen[outside[in_bitmap(tokens[outside], beyond)]] = True
            chosen = np.flatnonzero(chosen)
            before = contexts(units, ends)[chosen] % UNITS
            words.append(tokens[chosen])
            beside.append((units[chosen + 1] * UNITS + before).astype(np.uint16))  # an end follows every last word
        words, beside = np.concatenate(words), np.concatenate(beside)
        order = np.argsort(words)
        found, first = np.unique(words[order], return_index=True)
        offsets = np.append(first, len(words)).astype(np.int64) * 2
        listed = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(beside[order])])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), listed.cast(pa.binary())], names=["word", "beside"])


def train(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Normalised natural log-probabilities [context, unit] of a model fitted to run counts of that shape."""
    return fit_units(counts, seed)[0]


def fit_units(counts: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table of ``train`` and the units' vectors: as what follows, and as what stands before.

    Each step follows the expected gradient of the noise-contrastive objective over all contexts,
    with the units' own frequencies as the noise.
    """
    random = np.random.default_rng(seed)
    seen = counts.sum(1, keepdims=True)
    noise = (counts.sum(0) + 1) / (counts.sum() + counts.shape[1])
    expected = NOISE * seen * noise
    scale = 1 / max(counts.sum(), 1)
    weights = {"vectors": random.normal(0, 0.1, (UNITS, DIMENSIONS)), "targets": random.normal(0, 0.1, (UNITS, DIMENSIONS)),
               "before": np.eye(DIMENSIONS), "last": np.eye(DIMENSIONS), "bias": np.log(noise)}
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    first, second = np.divmod(np.arange(UNITS ** 2), UNITS)

    def scores() -> tuple[np.ndarray, np.ndarray]:
        predicted = (weights["vectors"] @ weights["before"])[first] + (weights["vectors"] @ weights["last"])[second]
        return predicted, predicted @ weights["targets"].T + weights["bias"]

    for step in range(1, STEPS + 1):
        predicted, score = scores()
        real = 1 / (1 + np.exp(np.log(NOISE * noise) - score))
        error = (counts * (1 - real) - expected * real) * scale
        back = error @ weights["targets"]
        by_first, by_second = (back.reshape(UNITS, UNITS, -1).sum(axis) for axis in (1, 0))
        slopes = {"targets": error.T @ predicted, "bias": error.sum(0), "before": weights["vectors"].T @ by_first,
                  "last": weights["vectors"].T @ by_second,
                  "vectors": by_first @ weights["before"].T + by_second @ weights["last"].T}
        for k, slope in slopes.items():
            mean, square = moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            weights[k] += RATE * (1 - step / STEPS) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-12)
    score = scores()[1]
    score -= score.max(1, keepdims=True)
    vectors = [v / np.sqrt((v ** 2).sum(1).mean()) for v in (weights["targets"], weights["vectors"] @ weights["last"])]
    return score - np.log(np.exp(score).sum(1, keepdims=True)), *vectors


def own_vectors(counts: np.ndarray, expected: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Vectors [word, dimension] whose products with the units' vectors are the log-ratios of counts to expected counts.

    Newton steps on the noise-contrastive objective, with the expected counts as the noise.
    """
    out = np.zeros((len(counts), DIMENSIONS))
    squares = (units[:, :, None] * units[:, None, :]).reshape(UNITS, -1)
    for _ in range(5):
        real = 1 / (1 + NOISE * np.exp(-np.clip(out @ units.T, -9, 9)))
        slope = (counts * (1 - real) - NOISE * expected * real) @ units - PENALTY * out
        curve = (((counts + NOISE * expected) * real * (1 - real)) @ squares).reshape(-1, DIMENSIONS, DIMENSIONS)
        change = np.linalg.solve(curve + PENALTY * np.eye(DIMENSIONS), slope[:, :, None])[:, :, 0]
        out += change / np.maximum(np.abs(change).max(1, keepdims=True), 1)
    return out


@dataclass
class Model:
    """The units' model and the dictionary's own vectors.

    ``table`` has the log-probability of each unit in each context, ``after`` and ``before`` the units'
    vectors, ``own`` those of each word and, last, zeros, and ``sums`` the logarithm of the weights of
    all words of a unit for each unit before them. ``own`` and ``sums`` are empty until words are fitted.
    """

    vocabulary: Vocabulary
    table: np.ndarray
    after: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    own: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_units(cls, vocabulary: Vocabulary, runs: np.ndarray) -> Model:
        table, after, before = fit_units(runs.reshape(-1, UNITS))
        return cls(vocabulary, table.astype(np.float32), after, before, runs.reshape(UNITS, UNITS, UNITS).sum(0) + 1e-3,
                   np.zeros((0, 2 * DIMENSIONS), np.float16), np.zeros((UNITS, UNITS)))

    def only(self, *parts: str) -> Model:
        """The model with these parts alone, for tasks that need no more."""
        return replace(self, **{part.name: None for part in fields(self) if part.name not in parts})

    def fit_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Own vectors from neighbours sorted by word: word, n, unit, held (in the dictionary), vectors."""
        follows = self.pairs / self.pairs.sum(1, keepdims=True)
        precedes = (self.pairs / self.pairs.sum(0)).T

        def fitted(words: np.ndarray, after: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
            n = after.sum(1)
            words, after, before, n = (x[n >= OWN] for x in (words, after, before, n))
            at = self.vocabulary.places(words.view(np.uint64))
            units = np.append(self.vocabulary.units, REST)[at]
            own = np.hstack([own_vectors(after, n[:, None] * follows[units], self.after),
                             own_vectors(before, n[:, None] * precedes[units], self.before)]).astype(np.float16)
            return pa.RecordBatch.from_pydict({
                "word": words, "n": n.astype(np.int64), "unit": units.astype(np.int32), "held": at < len(self.vocabulary.words),
                "vectors": pa.array([row.tobytes() for row in own], pa.binary())})

        left = np.empty(0, np.int64), np.zeros((0, UNITS)), np.zeros((0, UNITS))  # the last word may go on in the next batch
        for batch in batches:
            rows = batch.column(0).to_numpy()
            listed = batch.column(1).to_pylist()
            beside = np.frombuffer(b"".join(listed), np.uint16).astype(np.int64)
            words, of_row = np.unique(np.concatenate([left[0], rows]), return_inverse=True)
            of_token = np.repeat(of_row[len(left[0]):], [len(x) // 2 for x in listed]) * UNITS
            after, before = (np.bincount(of_token + units, minlength=len(words) * UNITS).reshape(-1, UNITS).astype(float)
                             for units in (beside // UNITS, beside % UNITS))
            after[of_row[:len(left[0])]] += left[1]
            before[of_row[:len(left[0])]] += left[2]
            left = words[-1:], after[-1:], before[-1:]
            yield fitted(words[:-1], after[:-1], before[:-1])
        yield fitted(*left)

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What own vectors add to the weights of each unit after each unit: place, weight."""
        for batch in batches:
            n, units = batch.column("n").to_numpy(), batch.column("unit").to_numpy()
            ratio = np.expm1(_halves(batch.column("vectors"))[:, DIMENSIONS:].astype(float) @ self.before.T)
            added = np.zeros((UNITS, UNITS))
            np.add.at(added, units, (n + 1.0)[:, None] * ratio)
            yield pa.RecordBatch.from_pydict({"place": np.arange(UNITS ** 2), "weight": added.ravel()})

    def gains(self, own: np.ndarray, units: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What words' own vectors add to the log-probability of the unit after them, and to their own.

        ``units`` are those of the words, ``beside`` has the units after and before them as one number.
        """
        own, (after, before) = own.astype(np.float32), np.divmod(beside, UNITS)
        ratio = own[:, :DIMENSIONS] @ self.after.astype(np.float32).T
        chosen = ratio[np.arange(len(own)), after]
        ratio += self.table[before * UNITS + units]
        np.exp(ratio, out=ratio)
        return (chosen - np.log(ratio.sum(1)),
                np.einsum("ij,ij->i", own[:, DIMENSIONS:], self.before.astype(np.float32)[before]))

    def score(self, block: Words) -> tuple[np.ndarray, ...]:
        """Of the block's tokens: words, places, the units beside them, log10(count + 1) and log10-probability, without
        the counts and own vectors of words outside the dictionary; and where the ends are."""
        tokens, at, units, ends = self.vocabulary.look_up(block)
        context = contexts(units, ends)
        before = context % UNITS
        beside = np.append(units[1:], END) * UNITS + before
        model = self.table[context, units] - np.where(units >= SINGLE, self.sums[units, before], 0.0)
        fitted = np.flatnonzero(self.own[at, 0])
        for part in np.array_split(fitted, len(fitted) // (1 << 13) + 1):
            after, own = self.gains(self.own[at[part]], units[part], beside[part])
            model[part + 1] += after
            model[part] += own
        counts = np.log10(np.append(self.vocabulary.counts, 0) + 1.0)[at]
        return tokens, at, beside, counts, model / np.log(10) + np.where(units >= SINGLE, counts, 0.0), ends

    def score_rare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What counts and own vectors of words outside the dictionary add: row, counts, gain.

        Takes row, beside, n, vectors (null without own ones).
        """
        for batch in batches:
            fitted = np.flatnonzero(batch.column(3).is_valid().to_numpy(zero_copy_only=False))
            counts = np.log10(batch.column(2).to_numpy() + 1.0)
            gain = counts.copy()
            if len(fitted):
                own = _halves(batch.column(3).drop_null())
                gain[fitted] += sum(self.gains(own, np.full(len(own), REST), batch.column(1).to_numpy()[fitted])) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(gain)], names=["row", "counts", "gain"])


def _halves(column: pa.Array) -> np.ndarray:
    return text_bytes(column.cast(pa.binary()))[0].view(np.float16).reshape(-1, 2 * DIMENSIONS)


def classes(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Classes 0 to BANDS - 1 of words with similar own vectors (weighted k-means)."""
    own = own.astype(np.float32)
    centres = own[np.argsort(-weights, kind="stable")[:BANDS]]
    for _ in range(20):
        nearest = np.argmin((centres ** 2).sum(1) - own @ (2 * centres).T, 1)
        size = np.bincount(nearest, weights, len(centres))
        sums = np.stack([np.bincount(nearest, weights * x, len(centres)) for x in own.T], 1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-9)[:, None], centres).astype(np.float32)
    return nearest


def score_texts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Per text what the dictionary settles, and the words still to be joined with the units beside them."""
    for batch in batches:
        columns = []
        for _, _, block in _texts(batch, 1):
            tokens, at, beside, counts, scores, ends = model.score(block)
            rows = len(ends)
            of_row = np.repeat(np.arange(rows), np.diff(block.bounds) + 1)
            rare = np.flatnonzero((at == len(model.vocabulary.words)) & (tokens != END_WORD))
            bounds = np.searchsorted(rare, np.concatenate([[0], ends + 1]))
            words = pa.StructArray.from_arrays([pa.array(tokens[rare].view(np.int64)), pa.array(beside[rare].astype(np.int32))],
                                               names=["word", "beside"])
            columns.append((np.diff(block.bounds) + 1, np.bincount(of_row, counts > 0, rows).astype(np.int64),
                            np.bincount(of_row, counts, rows), np.bincount(of_row, scores, rows),
                            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words)))
        if columns:
            *numbers, rare = zip(*columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.concatenate(x)) for x in numbers), pa.concat_arrays(rare), *batch.columns[2:]],
                names=["doc_id", "n_tokens", "n_known", "log_counts", "model", "rare", "held_out", "row"])


def fit_model(training: DataFrame, counts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the training texts, and the words outside its dictionary: word, n, vectors (null without own ones)."""
    vocabulary = Vocabulary.of(counts)

    def fit(vocabulary: Vocabulary, beyond: np.ndarray | None) -> tuple[Model, DataFrame, np.ndarray]:
        with shared(training, (vocabulary, beyond)) as held:
            runs = training.mapInArrow(lambda batches: count_runs(batches, held.value[0]), "run long, n long").groupBy("run").agg(
                F.sum("n").alias("n")).toPandas()  # at most UNITS^3 rows
            run_counts = np.zeros(UNITS ** 3)
            run_counts[runs["run"].to_numpy(np.int64)] = runs["n"]
            model = Model.of_units(vocabulary, run_counts)
            units = model.only("after", "before", "pairs")
            beside = training.mapInArrow(lambda batches: count_neighbours(batches, *held.value), "word long, beside binary")
            words = stored(beside.repartition("word").sortWithinPartitions("word").mapInArrow(
                lambda batches: replace(units, vocabulary=held.value[0]).fit_words(batches),
                "word long, n long, unit int, held boolean, vectors binary"), "word-vectors")
        known = words.filter("held").select("word", "vectors").toArrow()  # at most DICTIONARY rows
        at = vocabulary.places(known["word"].to_numpy().view(np.uint64))
        model.own = np.zeros((len(vocabulary.words) + 1, 2 * DIMENSIONS), np.float16)
        model.own[at] = _halves(known["vectors"])
        return model, words, at

    first, _, at = fit(vocabulary, None)
    units = np.where(vocabulary.units < SINGLE, vocabulary.units, REST)
    if len(at):
        units[at] = SINGLE + classes(first.own[at], vocabulary.counts[at].astype(float))
    del first  # its vectors take as much memory as those of the next
    vocabulary = replace(vocabulary, units=units)
    outside = counts.filter(F.floor(F.log2("n") * BINS_PER_DOUBLING) < vocabulary.least)
    beyond = bitmap(outside.filter(F.col("n") >= OWN).select("word"))
    model, words, _ = fit(vocabulary, beyond)

    weights = np.bincount(units, vocabulary.counts + 1.0, UNITS)
    weights[REST] = vocabulary.tokens + vocabulary.distinct + 1 - weights[:REST].sum()
    added = words.mapInArrow(model.only("before").weigh, "place long, weight double").groupBy("place").agg(
        F.sum("weight").alias("weight")).toPandas()
    sums = np.repeat(weights, UNITS)
    sums[added["place"].to_numpy(np.int64)] += added["weight"]
    model.sums = np.log(np.maximum(sums, 1.0)).reshape(UNITS, UNITS)
    return model, outside.join(words.filter("NOT held").select("word", "vectors"), "word", "left")


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10-probabilities of every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The texts with crc32(doc_id) % 7 = 2 are held out of all counts. ``base_score`` is that of
    single words with add-one smoothing, ``score`` that of the log-bilinear model. Tokens are what
    white space separates, with A-Z lower-cased, and the end of the text; an empty or null text has
    only its end. A null id counts as the empty string. Other columns are not read.
    """
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    texts = documents.select("doc_id", "text", (remainder == 2).alias("held_out"))
    training = texts.filter(~F.col("held_out")).select("text")
    counts = stored(training.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    "word-counts")
    model, outside = fit_model(training, counts)

    with shared(texts, model) as held:
        scored = stored(texts.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row")).mapInArrow(
            lambda batches: score_texts(batches, held.value),
            "doc_id long, n_tokens long, n_known long, log_counts double, model double, "
            "rare array<struct<word: long, beside: int>>, held_out boolean, row long"), "text-scores")
    rare = scored.select("row", F.inline("rare")).join(outside, "word").select("row", "beside", "n", "vectors").mapInArrow(
        model.only("table", "after", "before").score_rare, "row long, counts double, gain double").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum("counts").alias("rare_counts"), F.sum("gain").alias("rare_gain"))
    added = F.coalesce("rare_counts", F.lit(0.0))
    size = float(np.log10(model.vocabulary.tokens + model.vocabulary.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + added - F.col("n_tokens") * size).alias("base_score"),
        (F.col("model") + F.coalesce("rare_gain", F.lit(0.0))).alias("score"))
