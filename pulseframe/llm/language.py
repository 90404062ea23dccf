"""Language of documents and of their parts.

A model of character trigrams gives every word a score in each language.  The
scripts of a word's letters first narrow the languages it can be in.  A Viterbi
pass then labels the words of a text so that their scores are as high as
possible after a penalty for every switch, which yields spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.words import SPACE, find_words, slices, text_bytes

# The model is fitted on at most about this many labelled texts of each language, chosen by hash.
MAX_TRAINING_TEXTS = 20_000
BUCKETS = 1 << 15
SWITCH_PENALTY = 12.0
# Text bytes labelled at once, and those whose words are scored at once.  The running
# totals of the scores take about 40 times as much memory as the text.
LABELLED_BYTES = 4_000_000
SCORED_BYTES = 250_000
UNKNOWN = "und"
IMPOSSIBLE = -50.0  # score of a word in a language that does not use its script

# Code points of scripts that tell languages apart; letters of all other scripts are one more class.
SCRIPT_RANGES = (
    ((0x41, 0x2FF), (0x1E00, 0x1EFF)),  # Latin
    ((0x370, 0x3FF), (0x1F00, 0x1FFF)),  # Greek
    ((0x400, 0x52F),),  # Cyrillic
    ((0x530, 0x58F),),  # Armenian
    ((0x590, 0x5FF),),  # Hebrew
    ((0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),  # Arabic
    ((0x900, 0xFFF),),  # South and Southeast Asian scripts
    ((0x3040, 0x30FF),),  # Kana
    ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),  # Han
    ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),  # Hangul
)
N_SCRIPTS = len(SCRIPT_RANGES) + 2


def _script_table() -> np.ndarray:
    """The script of every code point; 0 is no letter."""
    scripts = np.full(0x110000, N_SCRIPTS - 1, dtype=np.uint8)
    for script, ranges in enumerate(SCRIPT_RANGES, 1):
        for first, last in ranges:
            scripts[first:last + 1] = script
    letters = np.zeros(len(scripts), dtype=bool)
    for found in regex.finditer(r"\p{L}+", "".join(map(chr, range(len(scripts))))):
        letters[found.start():found.end()] = True
    return scripts * letters


SCRIPTS = _script_table()
_ASCII_SCRIPTS = np.where(np.arange(256) < 0x80, SCRIPTS[:256], 0).astype(np.uint8)

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[SPACE] = 0x20


def letter_scripts(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text, the script of the letter that starts there, or 0."""
    scripts = _ASCII_SCRIPTS[data]
    for size, first, last in ((2, 0xC2, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xF4)):
        at = np.flatnonzero((data >= first) & (data <= last))
        code = data[at].astype(np.int32) & (0x7F >> size)
        for k in range(1, size):
            code = code << 6 | data[at + k] & 0x3F
        scripts[at] = SCRIPTS[code]
    return scripts


def _running_total(values: np.ndarray, dtype: type) -> np.ndarray:
    """Sums of the first 0, 1, ... values."""
    total = np.zeros(len(values) + 1, dtype=dtype)
    np.cumsum(values, dtype=dtype, out=total[1:])
    return total


def _trigrams(data: np.ndarray) -> np.ndarray:
    """For every byte, the bucket of it and its neighbours; white space is one symbol."""
    padded = np.full(len(data) + 2, 0x20, dtype=np.uint32)
    padded[1:-1] = _FOLDED[data]
    code = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - 15)


@dataclass
class LanguageModel:
    """Log probabilities of trigram buckets, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray  # bucket x language
    uses: np.ndarray  # script x language


def fit_language_model(docs: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Count trigrams and scripts per language over texts whose ``lang`` is not null.

    Of each language about ``max_texts`` texts are used, chosen by a hash of their
    id, or all if it has fewer.  What comes to the driver is one row per bucket
    and language.
    """
    known = docs.where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((max_texts / F.count("*")).alias("share"))
    chosen = (known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("share") * (1 << 40)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            grams, scripts = _trigrams(data), letter_scripts(data)
            for lang, a, b in zip(batch.column("lang").to_pylist(), offsets, offsets[1:]):
                counts = sums.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, dtype=np.int64))
                counts[:BUCKETS] += np.bincount(grams[a:b], minlength=BUCKETS)
                counts[BUCKETS:] += np.bincount(scripts[a:b], minlength=N_SCRIPTS)
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                 pa.array(counts[at])], ["lang", "feature", "n"])

    counts = (chosen.select("lang", "text").mapInArrow(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"]) if languages else []] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    uses = scripts >= 0.001 * np.maximum(scripts[1:].sum(axis=0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), uses)


def word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score of every word in every language, 0 for words without letters; and each word's letters.

    Works through the text in parts of about ``SCORED_BYTES`` that end with a word.
    """
    scores = np.empty((len(starts), len(model.languages)), dtype=np.float64)
    letters = np.empty(len(starts), dtype=np.int64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SCORED_BYTES, side="right")))
        _score_part(model, data, starts[i:j], ends[i:j], scores[i:j], letters[i:j])
        i = j
    return scores, letters


def _score_part(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                scores: np.ndarray, letters: np.ndarray) -> None:
    """Fill in ``scores`` and ``letters`` of consecutive words."""
    first, end = int(starts[0]), int(ends[-1])
    before = min(first, 1)  # the bytes next to the words are part of their trigrams
    grams = _trigrams(data[first - before:end + 1])[before:before + end - first]
    scripts = letter_scripts(data[first:end])
    starts, ends = starts - first, ends - first
    for k in range(len(model.languages)):
        total = _running_total(model.scores[:, k][grams], np.float64)
        scores[:, k] = total[ends] - total[starts]
    scores -= scores.max(axis=1, initial=-np.inf, keepdims=True)
    for script in range(1, N_SCRIPTS):
        if (scripts == script).any():
            total = _running_total(scripts == script, np.int64)
            has = total[ends] > total[starts]
            if model.uses[script].any():  # a script that no language uses rules none out
                scores[np.ix_(has, ~model.uses[script])] += IMPOSSIBLE
    total = _running_total(scripts > 0, np.int64)
    letters[:] = total[ends] - total[starts]
    scores[letters == 0] = 0


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word, with a penalty for each switch within a text.

    All texts of the slice advance together, one word per step, longest first.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(steps), side="left")  # texts with more than t words
    n_languages = scores.shape[1]
    came_from = np.empty(scores.shape, dtype=np.uint8 if n_languages < 256 else np.int32)
    own = np.arange(n_languages)
    reached = np.zeros((len(counts), n_languages))
    for t in range(steps):
        k, at = active[t], begins[:active[t]] + t
        now = reached[:k]
        leader = now.argmax(axis=1)
        switched = now[np.arange(k), leader] - penalty
        change = now < switched[:, None]
        came_from[at] = np.where(change, leader[:, None], own)
        reached[:k] = np.where(change, switched[:, None], now) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    state = reached.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        at = begins[:active[t]] + t
        labels[at] = state[:active[t]]
        state[:active[t]] = came_from[at, labels[at]]
    return labels


SPANS = T.ArrayType(T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("first_word", T.LongType()),
    T.StructField("n_words", T.LongType())]))
SPANS_ARROW = pa.list_(pa.struct(
    [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans`` from ``text`` alone.

    ``spans`` lists stretches of words in one language; ``lang_pred`` is the one
    that covers most letters and ``score`` its share of them.  A text that is
    null, has no letter or is read without any known language gives ``und`` and
    0.  Columns of these names are replaced, others are passed through.
    """
    added = ("lang_pred", "score", "spans")
    source = docs.select(*[c for c in docs.columns if c not in added])
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", LABELLED_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            n, words = batch.num_rows, find_words(data, offsets)
            lang, score = np.full(n, len(model.languages)), np.zeros(n)
            spans = pa.array([None] * n, SPANS_ARROW)
            if model.languages:
                scores, letters = word_scores(model, data, words.starts, words.ends)
                labels = best_labels(scores, words.first, penalty)
                sums = np.bincount(words.text * len(model.languages) + labels, letters,
                                   n * len(model.languages)).reshape(n, -1)
                in_text = sums.sum(axis=1)
                lang = np.where(in_text > 0, sums.argmax(axis=1), lang)
                score = sums.max(axis=1) / np.maximum(in_text, 1)
                spans = _spans(words, labels, names)
            score = np.where(lang == len(model.languages), 0.0, score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[lang], pa.string()), pa.array(score), spans],
                [*batch.schema.names, *added])

    schema = T.StructType([*source.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)])
    return source.mapInArrow(label, schema)


def _spans(words, labels: np.ndarray, names: np.ndarray) -> pa.Array:
    """Runs of equal labels within each text."""
    text = words.text
    begins = np.ones(len(labels), dtype=bool)
    begins[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    lengths = np.diff(np.append(at, len(labels)))
    values = pa.StructArray.from_arrays(
        [pa.array(names[labels[at]], pa.string()), pa.array(at - words.first[text[at]]), pa.array(lengths)],
        ["lang", "first_word", "n_words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), values)


def is_held_out(doc_id, parts: int = 4, part: int = 2):
    """Whether a document belongs to the part that models are tested on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))

