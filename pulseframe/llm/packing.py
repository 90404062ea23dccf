"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised, closed with a separator id and cut into pieces no
longer than a sequence.  Pieces are then placed best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it.

Best fit only looks at lengths, so equal pieces are interchangeable.  The
placement is planned on the histogram of piece lengths (at most
``sequence_length`` counts, however many documents there are) and moves whole
runs of equal pieces at a time; a segment tree over remaining capacities finds
the tightest open run in logarithmic time.  Executors then look up each piece
by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.words import slices
from pulseframe.tables import cut_lineage

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
# The text of the vocabulary's one special token, whose id follows those of all others.
END_OF_TEXT = "<|endoftext|>"
# Rows that one task ranks at once: pieces of a length are ranked in so many chunks.
CHUNK_ROWS = 20_000
CACHE_WORDS = 400_000

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space on both sides of a single blank: there a token can cross the blank.
_JOINED_BLANKS = re.compile(r"\s (?:\s|\Z)")


class WordTokens(dict):
    """Token ids, as little-endian bytes, of blank-led words; bounded in size.

    The tokenizer's split pattern never joins a blank before a visible
    character to what precedes it, so such words can be encoded one by one.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = np.array([len(ranks)], dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) < 64:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.text, text.split(END_OF_TEXT)))
        if _JOINED_BLANKS.search(text):
            return self.encode(text)
        head, *rest = text.split(" ")
        return self[head] + b"".join([self[" " + word] for word in rest])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table of words for each Python worker, kept from task to task."""
    return WordTokens(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None,
                     sequence_length: int = SEQUENCE_LENGTH, keep_ids: bool = True) -> DataFrame:
    """Token ids of every document, closed with id 0 and cut into pieces.

    ``tokenizer`` is the path of a byte-level BPE rank file, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names on the
    executors; its ids equal those of the ``tokenizers`` file of that name.  A document longer than a sequence is cut so that only its first
    piece is shorter.  Null and empty texts give one piece, the separator.
    Repeated rows give repeated pieces.  Only ``doc_id`` and ``text`` are read.
    ``ids`` is null without ``keep_ids``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        tokens, end = word_tokens(path), np.array([SEPARATOR], dtype="<u4").tobytes()
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = tokens.text(text or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % sequence_length or sequence_length, n + 1, sequence_length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if keep_ids else None))
            names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


class CapacityTree:
    """Segment tree over capacities 0 to n; finds the least marked one at or above a value."""

    def __init__(self, n: int):
        self.size = 1 << n.bit_length()
        self.marked = [0] * (2 * self.size)

    def add(self, capacity: int, change: int) -> None:
        at = capacity + self.size
        while at:
            self.marked[at] += change
            at //= 2

    def tightest(self, least: int) -> int | None:
        at = least + self.size
        if self.marked[at]:
            return least
        while at > 1:
            if at % 2 == 0 and self.marked[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.marked[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def plan_placement(counts: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int]]:
    """Best-fit decreasing over runs of equal pieces.

    Returns (length, first rank, first sequence, offset): the pieces of that
    length from that rank on, up to the next entry's, go to consecutive
    sequences, each at that offset.
    """
    tree, plan, opened = CapacityTree(sequence_length), [], 0
    runs: dict[int, list[tuple[int, int]]] = {}  # capacity -> (first sequence, how many)

    def put(capacity: int, first: int, count: int) -> None:
        runs.setdefault(capacity, []).append((first, count))
        tree.add(capacity, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                # All that is left opens sequences; a sequence takes as many equal pieces as fit
                # before the next is opened, which is what best fit does one piece at a time.
                per = sequence_length // length
                full, rest = divmod(left, per)
                for k in range(per):
                    if full:
                        plan.append((length, rank, opened, k * length))
                        rank += full
                if full and sequence_length - per * length:
                    put(sequence_length - per * length, opened, full)
                opened += full
                for k in range(rest):
                    plan.append((length, rank, opened, k * length))
                    rank += 1
                if rest:
                    put(sequence_length - rest * length, opened, 1)
                    opened += 1
                break
            first, count = runs[capacity].pop()
            tree.add(capacity, -1)
            per = capacity // length  # the run's sequences are filled one after the other
            full = min(count, left // per)
            offset = sequence_length - capacity
            if full:
                for k in range(per):
                    plan.append((length, rank, first, offset + k * length))
                    rank += full
                left -= full * per
                if capacity - per * length:
                    put(capacity - per * length, first, full)
            if full < count:
                if left:  # fewer than fill one sequence
                    for k in range(left):
                        plan.append((length, rank, first + full, offset + k * length))
                        rank += 1
                    put(capacity - left * length, first + full, 1)
                    full, left = full + 1, 0
                if full < count:
                    put(capacity, first + full, count - full)
    return plan


def rank_within_length(pieces: DataFrame) -> DataFrame:
    """Number equal pieces from 0 in chunks, so that a common length is not one task's work."""
    chunks = max(1, -(-pieces.count() // CHUNK_ROWS))
    keyed = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks)))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("length", "chunk").count()
              .withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .drop("count"))
    inside = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece")
    return (keyed.withColumn("place", F.row_number().over(inside) - 1)
            .join(starts, ["length", "chunk"])
            .withColumn("rank", F.col("earlier") + F.col("place"))
            .drop("chunk", "earlier", "place"))


def pack(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    ``pieces`` is read several times: pass a stored table.  Offsets leave no gap
    within a sequence.  Repeated rows are separate pieces.  An empty table gives
    an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = np.array(plan_placement(counts, sequence_length), dtype=np.int64).reshape(-1, 4)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] << 48 | plan[:, 1]  # length, then rank

    # Only lengths and ranks go to Python: token ids stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    ranked = rank_within_length(pieces).withColumn("place", locate("length", "rank"))
    return ranked.select(*pieces.columns, "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids; ``packed`` must have kept ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   sequence_length: int = SEQUENCE_LENGTH, keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place."""
    pieces = tokenized_pieces(docs, tokenizer, sequence_length, keep_ids)
    return pack(cut_lineage(pieces), sequence_length)
