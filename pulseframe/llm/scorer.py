"""A learned quality score for texts.

Word vectors come from random indexing.  Every word owns a fixed, nearly empty
random vector, and what stands around a word in the corpus, added up, becomes its
meaning.  Vectors of words that keep the same company point the same way.  Words
share a table of fixed size by their hash, so the table stays small however many
words a corpus has, and tasks add up their parts of it independently.

A text is pooled into the mean and the spread of its words' vectors, how much near
words resemble each other, and its length.  A network of two layers, fitted on
labelled texts, turns that into a probability, and a temperature found on texts
apart makes the probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.pieces import pieces
from pulseframe.llm.words import SPACE, SpanHasher, mix

BUCKETS = 1 << 13
SIZE = 32
MARKS = 4  # filled places of a word's own random vector
REACH = 2  # words on either side that count as company
LAGS = 4  # words are compared with as many that follow
PARTS = 32  # the table is added up in so many parts

TRAIN_TEXTS = 10_000  # labelled texts of each class that the network is fitted on, about
HIDDEN = 32
EPOCHS = 40
BATCH = 64
APART = 5  # one in so many of them sets the temperature

_OTHER = np.ones(256, dtype=bool)  # bytes that are a word by themselves
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _OTHER[_low:_high] = False
_OTHER[SPACE] = False

_draw = mix(np.arange(BUCKETS * MARKS, dtype=np.uint64) + np.uint64(1)).reshape(BUCKETS, MARKS)
PLACE = (_draw % np.uint64(SIZE)).astype(np.int64)
SIGN = np.where(_draw >> np.uint64(63), 1.0, -1.0)


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and the position of its text.

    Words are runs of letters and digits; any other visible character is one too.
    """
    inside, alone = ~SPACE[data], _OTHER[data]
    starts = inside & (alone | np.concatenate(([True], (~inside | alone)[:-1])))
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    starts = np.flatnonzero(starts)
    stop = np.concatenate((~inside | alone, [True]))
    stop[offsets[1:]] = True
    stops = np.flatnonzero(stop)
    ends = np.where(alone[starts], starts + 1, stops[np.minimum(np.searchsorted(stops, starts + 1), len(stops) - 1)])
    text = np.searchsorted(offsets, starts, side="right") - 1
    return (SpanHasher(data)(starts, ends) % np.uint64(BUCKETS)).astype(np.int64), text


def _company(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The random vectors around every word, added up by the word's bucket."""
    cells, signs = [np.zeros(0, np.int64)], [np.zeros(0)]
    for step in range(1, REACH + 1):
        same = text[step:] == text[:-step]
        left, right = word[:-step][same], word[step:][same]
        for here, near in ((left, right), (right, left)):
            cells.append((here[:, None] * SIZE + PLACE[near]).ravel())
            signs.append(SIGN[near].ravel())
    return np.bincount(np.concatenate(cells), np.concatenate(signs), BUCKETS * SIZE).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length 1 for every bucket (0 for unused ones), from all texts of ``docs``.

    Only sums of fixed size leave a task, and only the finished table, of
    ``BUCKETS`` times ``SIZE`` numbers, comes to the driver.
    """

    def rows(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["part", "sums"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column("text")):
                total += _company(*word_buckets(data, offsets))
        yield rows({i: part for i, part in enumerate(np.split(total, PARTS)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums")):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_buffer(), np.int64)
        yield rows(sums)

    schema = "part int, sums binary"
    found = docs.select("text").mapInArrow(gather, schema).repartition("part").mapInArrow(add, schema).toArrow()
    total = np.zeros((PARTS, BUCKETS * SIZE // PARTS))
    for part, values in zip(found["part"].to_pylist(), found["sums"].to_pylist()):
        total[part] = np.frombuffer(values, np.int64)
    total = total.reshape(BUCKETS, SIZE)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    vectors = total / np.maximum(length, 1)
    # What is common to all words tells them apart no better.
    vectors -= (length > 0) * vectors.sum(axis=0) / max((length > 0).sum(), 1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """What the network sees of each text; 0 for texts without a word.

    Mean and spread of the word vectors, the mean cosine of words one to ``LAGS``
    places apart, and the logarithm of the number of words.
    """
    sums = np.zeros((len(column), 2 * SIZE + LAGS))
    counts = np.zeros(len(column))
    for row, data, offsets in pieces(column):
        word, text = word_buckets(data, offsets)
        if not len(word):
            continue
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        at = row + text[starts]
        found = vectors[word]
        alike = np.zeros((len(word), LAGS), dtype=np.float32)
        for lag in range(1, LAGS + 1):
            same = text[lag:] == text[:-lag]
            alike[lag:, lag - 1] = np.einsum("ij,ij->i", found[lag:], found[:-lag]) * same
        for values, place in ((found, slice(SIZE)), (found * found, slice(SIZE, 2 * SIZE)), (alike, slice(2 * SIZE, None))):
            sums[at, place] += np.add.reduceat(values, starts, axis=0, dtype=np.float64)
        counts[at] += np.diff(np.append(starts, len(word)))
    means = sums / np.maximum(counts, 1)[:, None]
    spread = np.sqrt(np.maximum(means[:, SIZE:2 * SIZE] - means[:, :SIZE] ** 2, 0))
    return np.hstack([means[:, :SIZE], spread, means[:, 2 * SIZE:], np.log1p(counts)[:, None]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides what comes out."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((rows - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(rows) / self.temperature)


def fit_network(rows: np.ndarray, labels: np.ndarray, importance: np.ndarray, seed: int = 0) -> Network:
    """Fit by Adam on most rows, then choose the temperature that suits the others best."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    apart, fitted = order[:len(order) // APART], order[len(order) // APART:]
    scale = np.maximum(rows[fitted].std(axis=0), 1e-3)
    width = rows.shape[1]
    weights = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    network = Network(rows[fitted].mean(axis=0), scale, weights)
    inputs = (rows - network.centre) / scale
    slow, fast, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(fitted), max(1, len(fitted) // BATCH)):
            hidden = np.tanh(inputs[part] @ weights[0] + weights[1])
            error = importance[part] * (sigmoid(hidden @ weights[2] + weights[3][0]) - labels[part]) / len(part)
            back = error[:, None] * weights[2] * (1 - hidden ** 2)
            step += 1
            slopes = [inputs[part].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m, v in zip(weights, slopes, slow, fast):
                m += 0.1 * (g + 1e-4 * w - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(apart):
        logits, sign = network.logits(rows[apart]), 1 - 2 * labels[apart]
        choices = 2.0 ** np.linspace(-2, 5, 57)
        losses = [(importance[apart] * np.logaddexp(0, sign * logits / t)).sum() for t in choices]
        network.temperature = float(choices[int(np.argmin(losses))])
    return network


@dataclass
class QualityScorer:
    vectors: np.ndarray
    network: Network | None

    def scores(self, column: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(column), 0.5)
        return self.network.probabilities(pooled(column, self.vectors))


def fit_scorer(docs: DataFrame, labelled: DataFrame, train_texts: int = TRAIN_TEXTS) -> QualityScorer:
    """Word vectors from all ``docs``, the network from ``labelled`` (``doc_id, quality``).

    Of each class, about ``train_texts`` labelled texts are used, drawn by a hash
    of their id, and count for those left out.  Null labels are skipped; without
    any label every text scores 0.5.
    """
    vectors = word_vectors(docs)
    labelled = labelled.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    sizes = {r["quality"]: r["count"] for r in labelled.where("quality in (0, 1)").groupBy("quality").count().collect()}
    if not sizes:
        return QualityScorer(vectors, None)
    share = {label: min(1.0, train_texts / size) for label, size in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = labelled.where(" or ".join(f"quality = {label}" for label in sizes)).where(
        draw < F.when(F.col("quality") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))],
                ["doc_id", "quality", "pooled"])

    # The chosen ids are about 2 * train_texts, so every task can hold them.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
             .mapInArrow(pool, "doc_id long, quality int, pooled array<double>").toPandas()
             .sort_values(["doc_id", "quality"]))
    if found.empty:
        return QualityScorer(vectors, None)
    labels = found["quality"].to_numpy().astype(float)
    importance = np.where(labels == 1, 1 / share.get(1, 1.0), 1 / share.get(0, 1.0))
    return QualityScorer(vectors, fit_network(np.vstack(found["pooled"]), labels, importance / importance.mean()))


def score_texts(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """``doc_id, score`` for every row: the probability that the text is good, from 0 to 1.

    Texts without a word, null ones included, get the score of an empty text;
    repeated rows score alike, and an empty table gives no rows.  Long texts are
    read in pieces.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scorer.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
