"""How far the wording of sources in one language differs.

Every source's share of each term is compared with that of every other source,
over the whole vocabulary.  Most terms are rare, and many of them occur equally
often in the same sources.  So terms with equal counts are put next to each other,
each source's column of counts is stored as runs of equal values, and two sources
are compared once per stretch in which neither changes, times its length.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.llm.pieces import pieces
from pulseframe.llm.words import slices
from pulseframe.tables import cut_lineage

MIN_DOCS = 3
SCALE = 1_000_000_000
TOP_TERMS = 200
# Counts (sources times terms) that one task compares at a time.
BLOCK_CELLS = 1 << 22
# Text whose terms are added up before they leave a task.
BATCH_BYTES = 16_000_000

_LETTER = np.arange(256) >= 0x80
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _terms(column: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """All terms of a column's texts, in lower case, and the row of each."""
    terms, rows = [], []
    for row, data, offsets in pieces(column):
        inside = _LETTER[data]
        starts = inside & ~np.concatenate(([False], inside[:-1]))
        first = offsets[:-1][offsets[:-1] < len(data)]
        starts[first] = inside[first]  # also where the text before ends in a term
        starts = np.flatnonzero(starts)
        letters = np.concatenate(([0], np.cumsum(inside)))  # up to each byte
        ends = np.append(letters[starts], letters[-1])
        terms.append(pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])))
        rows.append(row + np.searchsorted(offsets, starts, side="right") - 1)
    return pa.chunked_array(terms, pa.large_string()), np.concatenate(rows or [np.zeros(0, np.int64)])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, added up per batch of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            terms, row = _terms(batch.column("text"))
            if not len(terms):
                continue
            terms = terms.dictionary_encode().combine_chunks()
            names, code = terms.dictionary, terms.indices.to_numpy().astype(np.int64)
            groups = pa.StructArray.from_arrays([batch.column(c) for c in ("lang", "source")], ["lang", "source"])
            group, kinds = _numbered(groups)
            cell, n = np.unique(row * len(names) + code, return_counts=True)  # a term in a text
            cell = group[cell // len(names)] * len(names) + cell % len(names)
            cell, at = np.unique(cell, return_inverse=True)
            kind, name = pa.array(cell // len(names)), pa.array(cell % len(names))
            yield pa.RecordBatch.from_arrays(
                [*[kinds.field(c).take(kind) for c in ("lang", "source")], names.take(name).cast(pa.string()),
                 pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at))],
                ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _numbered(groups: pa.StructArray) -> tuple[np.ndarray, pa.StructArray]:
    """A number for every row, equal for equal rows, and the row that each number stands for."""
    lang, source = (groups.field(c).dictionary_encode() for c in ("lang", "source"))
    pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    _, first, number = np.unique(pair, return_index=True, return_inverse=True)
    return number, groups.take(pa.array(first))


def scaled_share(n: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * n / total), for n up to total, without leaving 64-bit integers."""
    share, rest = n // total, n % total
    for _ in range(3):  # SCALE is 1000 cubed
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def compare_columns(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Sums of f for each pair of sources, the second one's share being the base.

    ``counts`` has a row per source and a column per term; ``totals`` are the
    sources' terms in all, ``terms`` is the size of the vocabulary.
    """
    order = np.lexsort(counts)
    runs = []
    for column, total in zip(counts, totals):
        column = column[order]
        starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
        runs.append((starts, scaled_share(column[starts] + 1, int(total) + terms)))
    sums = np.zeros((len(runs), len(runs)), dtype=np.int64)
    for a, (starts_a, share_a) in enumerate(runs):
        for b, (starts_b, share_b) in enumerate(runs[:a]):
            starts = np.union1d(starts_a, starts_b)
            length = np.diff(np.append(starts, len(order)))
            p = share_a[np.searchsorted(starts_a, starts, side="right") - 1]
            q = share_b[np.searchsorted(starts_b, starts, side="right") - 1]
            square = (p - q) ** 2
            sums[a, b], sums[b, a] = (square // q * length).sum(), (square // p * length).sum()
    return sums


def _compare_block(vocabulary: pa.Table, sources: pa.Table) -> pa.Table:
    """All pairs of sources over one block of a language's vocabulary."""
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    if vocabulary.num_rows:
        lists = vocabulary["counts"].combine_chunks()
        cells, term = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        counts = np.zeros((len(names), len(lists)), dtype=np.int64)
        counts[pc.index_in(cells.field("source"), value_set=names).to_numpy(), term] = cells.field("n").to_numpy()
        sums = compare_columns(counts, totals, sources["terms"][0].as_py())
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()),
                     "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})


def _share(n: Column, total: Column) -> Column:
    wide = n.cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, total.cast("decimal(28,0)")) + 1


def source_divergence(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart in its language.

    With ``part`` 'pair', ``item`` is another source of the language and
    ``value`` how far the wording differs from it; with 'term', ``item`` is one of
    the ``top`` terms that the source uses more than its language does.  Terms are
    runs of letters, ASCII ones in lower case, that ``MIN_DOCS`` rows of the
    language hold.  Null texts, languages and sources count as empty ones, and
    sources without a kept term are compared all the same.  Each row counts,
    repeated ones too; an empty table gives no rows; other columns are ignored.
    Long texts are read in pieces.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # Dealt by term once, which serves both groupings.
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = cut_lineage(
        by_source.groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= MIN_DOCS).drop("docs"))
    cells = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = cut_lineage(
        docs.select("lang", "source").distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0))

    blocks = cut_lineage(sources.groupBy("lang", "terms").count().select("lang", F.ceil(F.greatest(
        F.col("terms") * F.col("count") / BLOCK_CELLS, F.lit(1))).cast("int").alias("blocks")))
    left = kept.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "counts")
    right = sources.join(blocks, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total", "terms")
    pairs = (left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block"))
             .applyInArrow(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p = _share(F.col("n") + 1, F.col("total") + F.col("terms"))
    q = _share(F.col("lang_n") + 1, F.col("lang_total") + F.col("terms"))
    terms = (cells.join(sources, ["lang", "source"]).withColumn("p", p).withColumn("q", q).where("p > q")
             .select("lang", "source", F.col("term").alias("item"),
                     F.expr("(p - q) * (p - q) div q").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best)).select(*columns)
            .union(terms.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(best))
                   .where(F.col("rank") <= top).select(*columns)))
