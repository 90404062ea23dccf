"""Quality rules on text statistics, with an isolation forest for what rules miss.

Each text gets counts that fixed rules judge.  An isolation forest looks at
ratios made from the same counts: a text that few random splits set apart from
the others is unusual.  How unusual is too unusual is read off labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.words import SPACE, SpanHasher, find_words, mix, per_text, shingles, slices, text_bytes

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words
TREES = 100
TREE_ROWS = 256  # texts that each tree is grown on
SCORE_BINS = 1000
# Labelled good texts that the forest may reject, at most.
MAX_LOST = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters",
          "n_digits", "n_marks")
RATIOS = ("symbols", "repeated", "upper", "digits", "marks", "word_length", "dup_lines")


def _bytes_in(text: str) -> np.ndarray:
    return np.isin(np.arange(256), list(text.encode()))


_SYMBOL, _UPPER, _DIGIT = _bytes_in("#*$%&|<>"), np.zeros(256, bool), _bytes_in("0123456789")
_UPPER[0x41:0x5B] = True
_LETTER = _UPPER | np.roll(_UPPER, 0x20)
_MARK = _bytes_in("!?;:=+_~^@/\\[]{}()\"|")
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a slice; all 0 for a null text."""
    data, offsets = text_bytes(column)
    n, words, span = len(column), find_words(data, offsets), SpanHasher(data)
    hashes, text = span(words.starts, words.ends), words.text

    def distinct(value: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((value, of))
        value, of = value[order], of[order]
        new = np.ones(len(value), dtype=bool)
        new[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[new], minlength=n)

    value, at = shingles(hashes, words, WINDOW)
    keys = value ^ mix(text[at] + 1)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(hashes) + WINDOW, dtype=bool)
    if len(twice):
        begins = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(WINDOW):
            repeated[begins + k] = True

    feeds = np.flatnonzero(data == 0x0A)
    begins = np.union1d(offsets[:-1], feeds + 1)
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = ends - (data[ends - 1] == 0x0A)
    line_text = np.searchsorted(offsets, begins, side="right") - 1
    filled = np.searchsorted(words.starts, begins) < np.searchsorted(words.starts, ends)
    begins, ends, line_text = begins[filled], ends[filled], line_text[filled]
    lines = np.bincount(line_text, minlength=n)

    return {
        "n_words": words.counts,
        "word_chars": per_text(_STARTS_CHAR[data] & ~SPACE[data], offsets),
        "n_symbols": per_text(_SYMBOL[data], offsets),
        "n_dup_lines": lines - distinct(span(begins, ends), line_text),
        "n_repeat_words": np.bincount(text[repeated[:len(hashes)]], minlength=n),
        "n_upper": per_text(_UPPER[data], offsets),
        "n_letters": per_text(_LETTER[data], offsets),
        "n_digits": per_text(_DIGIT[data], offsets),
        "n_marks": per_text(_MARK[data], offsets),
    }


def ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest sees: shares that do not depend on a text's length."""
    c = {k: np.asarray(v, dtype=np.float64) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.sqrt(np.column_stack([  # the root spreads small shares
        c["n_symbols"] / chars, c["n_repeat_words"] / words,
        c["n_upper"] / np.maximum(c["n_letters"], 1), c["n_digits"] / chars, c["n_marks"] / chars,
        np.minimum(c["word_chars"] / words, 30) / 30,
        np.minimum(c["n_dup_lines"] / words, 1)]))


@dataclass
class IsolationForest:
    """Trees as arrays: node k has children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # tree x node, -1 at a leaf
    split: np.ndarray
    depth: np.ndarray  # path length that ends at the node
    normal: float  # mean path length in a random tree

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(int(math.log2(len(feature) + 1)) - 1):
                f = feature[node]
                below = rows[every, f] < split[node]
                node = np.where(f < 0, node, 2 * node + 2 - below)
            total += depth[node]
        return 2.0 ** (-total / max(len(self.feature), 1) / self.normal)


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a random binary tree of n rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(sample: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES,
                rows: int = TREE_ROWS, seed: int = 0) -> IsolationForest:
    """Split the space from ``low`` to ``high`` at random until sampled rows stand alone.

    Splits fall anywhere in a node's part of the space, also where the sample
    has no rows; what comes to lie there later is isolated after a short path.
    """
    rng = np.random.default_rng(seed)
    rows = min(rows, len(sample))
    height = max(1, math.ceil(math.log2(max(rows, 2))))
    nodes = 2 ** (height + 1) - 1
    feature = np.full((trees, nodes), -1)
    split, depth = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees):
        todo = [(0, 0, sample[rng.permutation(len(sample))[:rows]], low, high)]
        while todo:
            node, level, part, low_here, high_here = todo.pop()
            wide = np.flatnonzero(high_here > low_here)
            if level == height or len(part) < 2 or not len(wide):
                depth[t, node] = level + _mean_path(len(part))
                continue
            f = rng.choice(wide)
            at = rng.uniform(low_here[f], high_here[f])
            feature[t, node], split[t, node] = f, at
            below, upper, lower = part[:, f] < at, high_here.copy(), low_here.copy()
            upper[f] = lower[f] = at
            todo += [(2 * node + 1, level + 1, part[below], low_here, upper),
                     (2 * node + 2, level + 1, part[~below], lower, high_here)]
    return IsolationForest(feature, split, depth, _mean_path(rows) or 1.0)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each text's words, symbols and repeats; one row per row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]],
                ["doc_id", *COUNTS])

    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in COUNTS]])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def base_failed():
    """Too few words, or too many in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


@dataclass
class QualityModel:
    forest: IsolationForest
    threshold: float

    def scores(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        return self.forest.score(ratios(counts))


def add_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """The statistics with ``anomaly``, the forest's score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(ratios(counts)))],
                                             [*batch.schema.names, "anomaly"])

    return statistics.mapInArrow(score, T.StructType(
        [*statistics.schema.fields, T.StructField("anomaly", T.DoubleType())]))


def fit_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest on good labelled texts and set its threshold on all labelled texts.

    The forest is grown on at most ``TREES * TREE_ROWS`` of the rows labelled
    good, the first by a hash of their id; that is all an isolation forest uses.
    The threshold is the score that tells bad rows from good ones best, a good
    one lost weighing ten times a bad one caught, and rejects no more than ``MAX_LOST`` of the good ones; it comes from counts per
    score bin over every labelled row that the fixed rules pass.  Without labels
    of both kinds nothing is rejected.  ``statistics`` is read twice: pass a
    stored table.
    """
    labelled = (statistics.where(~base_failed())
                .join(labels.select("doc_id", "quality").where("quality is not null").distinct(), "doc_id"))
    good = (labelled.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(TREES * TREE_ROWS)
            .select(*COUNTS).toPandas())
    low, high = np.zeros(len(RATIOS)), np.ones(len(RATIOS))
    if good.empty:
        return QualityModel(grow_forest(low[None], low, high), math.inf)
    forest = grow_forest(ratios({c: good[c].to_numpy() for c in COUNTS}), low, high)
    bins = (add_scores(labelled, forest)
            .groupBy(F.floor(F.col("anomaly") * SCORE_BINS).alias("bin"))
            .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("quality") == 0, 1).otherwise(0)).alias("bad"))
            .orderBy("bin").toPandas())
    lost = bins["good"][::-1].cumsum()[::-1] / max(bins["good"].sum(), 1)
    caught = bins["bad"][::-1].cumsum()[::-1] / max(bins["bad"].sum(), 1)
    gain = (caught - 10 * lost).where(lost <= MAX_LOST, -1.0)
    if not gain.max() > 0:
        return QualityModel(forest, math.inf)
    return QualityModel(forest, float(bins["bin"][gain.idxmax()]) / SCORE_BINS)


def judge(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``statistics`` with ``base_failed``, ``anomaly`` and ``kept``."""
    return (add_scores(statistics, model.forest)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(model.threshold))))


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that the rules and the forest keep, all columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = text_counts(batch.column("text"))
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
            yield batch.filter(pa.array(~failed & (model.scores(counts) < model.threshold)))

    return docs.mapInArrow(keep, docs.schema)
