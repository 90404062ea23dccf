"""Near-duplicate texts by ProbMinHash signatures, banding and verification.

A text is a set of five-word shingles weighted by how often each occurs.  In
ProbMinHash every shingle is a source of random arrivals, the faster the higher
its weight; each arrival lands on one signature component, and the component
keeps the shingle that arrived first.  Two texts agree in a component with
probability equal to their probability Jaccard similarity.  Shingles whose next
arrival comes after all components are taken drop out early.

Texts that agree in a whole band of components meet in a bucket.  A bucket's
members are compared with its centre, the text that shares most buckets with
others (in a family of edited copies that is the original), so a large group
costs one comparison per member.  Members of a bucket that are still apart
meet centres drawn by hash in the next passes, another one in each bucket,
until a pass finds no new link or ``passes`` are done.

What is then still apart in a bucket is settled exactly.  Similar texts share
most of their weight, so the first shingle they share, in any fixed order of all
shingles, comes early in both.  With rare shingles first, few other texts meet
there.  Each text also has a small bitmap with a bit turned over for every shingle:
two bitmaps never differ in more bits than the texts do in shingles, which rules out
most members of a family that are just not similar enough.  All others are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.llm.words import SpanHasher, Words, find_words, mix, shingles, slices, text_bytes
from pulseframe.tables import cut_lineage

WIDTH = 5
THRESHOLD = 0.8
BANDS = 24
ROWS = 5
PASSES = 4
# Members that one task compares with a centre before the next task takes over.
GROUP_ROWS = 500
# Rows of ids that one file of a stored table holds.
FILE_ROWS = 2_000_000
# Texts that hold a shingle are counted by this many upper bits of its hash.
COUNT_BITS = 20
BITMAP_WORDS = 8  # of 64 bits each
ROUNDING = 1e-9


def weighted_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a slice's texts: position of the text, hash, number of places.

    A text of one to four words has one shingle, all its words.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes = SpanHasher(data)(words.starts, words.ends)
    value, at = shingles(hashes, words, WIDTH)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < WIDTH))
    if len(short):
        whole = [int(mix(np.array([hash_of(hashes, words, i)]))[0]) for i in short]
        value = np.concatenate((value, np.array(whole, dtype=np.uint64)))
        text = np.concatenate((text, short))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    return text[begins], value[begins], np.diff(np.append(begins, len(value)))


def hash_of(hashes: np.ndarray, words: Words, i: int) -> np.uint64:
    """One hash for the whole sequence of a short text's words."""
    total = np.uint64(0)
    for h in hashes[words.first[i]:words.first[i + 1]]:
        total = mix(np.array([total ^ h]))[0]
    return total


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, n: int,
               size: int = BANDS * ROWS) -> np.ndarray:
    """ProbMinHash signatures (n x size) of ``n`` texts given by their weighted shingles."""
    times = np.full(n * size, np.inf)
    taken_by = np.zeros(n * size, dtype=np.uint64)
    clock, step = np.zeros(len(value)), 0
    while len(value):
        step += 1
        draw = mix(value + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        # The upper 40 bits give the waiting time, the lower 24 the component.
        clock = clock - np.log(((draw >> np.uint64(24)) + np.uint64(1)).astype(np.float64) / 2.0 ** 40) / weight
        part = text * size + ((draw & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(times, part, clock)
        won = times[part] == clock
        taken_by[part[won]] = value[won]
        last = times.reshape(n, size).max(axis=1)
        going = clock < last[text]
        text, value, weight, clock = text[going], value[going], weight[going], clock[going]
    return taken_by.reshape(n, size)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two weighted sets (sorted distinct values, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    x, y = a[1][i].astype(float), b[1][j].astype(float)
    only_x, only_y = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    ratio = x / y
    # A shingle of ratio r meets x-weights of larger ratios and y-weights of ratios up to r.
    cut = np.searchsorted(ratio, ratio, side="right")
    sum_x = np.concatenate(([0.0], np.cumsum(x)))
    sum_y = np.concatenate(([0.0], np.cumsum(y)))
    return float((1 / ((sum_x[-1] - sum_x[cut] + only_x) / x + (sum_y[cut] + only_y) / y)).sum())


def band_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, same`` (a hash of the exact words) and ``bands`` (one hash per band)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(BANDS, dtype=np.uint64) + np.uint64(1))
        for batch in slices(batches, "text"):
            text, value, weight = weighted_shingles(batch.column("text"))
            signature = signatures(text, value, weight, batch.num_rows)
            bands = np.repeat(salt[None], batch.num_rows, axis=0)
            for k in range(ROWS):
                bands = mix(bands ^ signature[:, k::ROWS]) + np.uint64(k)
            filled = np.bincount(text, minlength=batch.num_rows) > 0
            batch, bands = batch.filter(pa.array(filled)), bands[filled].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("same"),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS),
                                          pa.array(bands.ravel()))], ["doc_id", "same", "bands"])

    return (docs.select("doc_id", F.md5("text").alias("same"), "text")
            .mapInArrow(sign, "doc_id long, same string, bands array<long>"))


def verified(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD,
             files: int | None = None) -> DataFrame:
    """Those of ``pairs(doc, centre)`` whose texts are at least ``threshold`` similar, stored.

    Each centre's text goes once to every task that compares members with it;
    a group is split into parts of about ``GROUP_ROWS`` members.
    """
    parts = (pairs.groupBy("centre").count()
             .select("centre", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    groups = (pairs.join(parts, "centre")
              .groupBy("centre", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part"))
              .agg(F.collect_list("doc").alias("docs")))
    # Stored, so that Spark sees how small it is and need not shuffle the texts for a few pairs.
    asked = cut_lineage(groups.select(
        F.explode(F.concat(F.array("centre"), "docs")).alias("doc"), "centre", "part"), files)
    rows = (asked.join(texts.select(F.col("doc_id").alias("doc"), "text"), "doc")
            .repartition("centre", "part")
            .sortWithinPartitions("centre", "part", F.col("doc") != F.col("centre")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, None
        for batch in slices(batches, "text"):
            text, value, weight = weighted_shingles(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            docs, centres = (batch.column(c).to_numpy() for c in ("doc", "centre"))
            linked = []
            for i, (doc, centre) in enumerate(zip(docs, centres)):
                own = value[cuts[i]:cuts[i + 1]], weight[cuts[i]:cuts[i + 1]]
                if doc == centre:
                    at, held = centre, (own[0].copy(), own[1].copy())
                elif centre == at and probability_jaccard(own, held) >= threshold:
                    linked.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(centres[linked])], ["u", "v"])

    return cut_lineage(rows.select("doc", "centre", "text").mapInArrow(compare, "u long, v long"), files)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """For each value of a hash's upper bits, how often the texts hold shingles with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in slices(batches, "text"):
            _, value, _ = weighted_shingles(batch.column("text"))
            sums += np.bincount((value >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(sums))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["part", "n"])

    found = (texts.select("text").mapInArrow(count, "part long, n long")
             .groupBy("part").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["part"].to_numpy()] = found["n"].to_numpy()
    return counts


def bitmaps(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts the parity of its distinct shingles in every bucket of a hash."""
    found = np.zeros((n, BITMAP_WORDS), dtype=np.uint64)
    word = (value >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
    np.bitwise_xor.at(found, (text, word.astype(np.int64)), np.uint64(1) << (value & np.uint64(63)))
    return found


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """``doc, shingle, before, bits, weight``: the rarest shingles of each text that other texts may hold.

    ``before`` is the share of the text's weight on rarer shingles.  It is at most
    1 - ``threshold`` for the first shingle shared with a text that is similar enough.
    ``bits`` is the text's bitmap and ``weight`` the number of its shingles, repeats counted.
    """
    counts = shingle_counts(texts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, value, weight = weighted_shingles(batch.column("text"))
            seen = counts[(value >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            bits = bitmaps(text, value, batch.num_rows).view(np.int64)
            order = np.lexsort((value, seen, text))
            text, value, seen = text[order], value[order], seen[order]
            total = np.concatenate(([0], np.cumsum(weight[order])))
            cuts = total[np.searchsorted(text, np.arange(batch.num_rows + 1))]
            before = (total[:-1] - cuts[text]) / (cuts[text + 1] - cuts[text])
            at = np.flatnonzero((before <= 1 - threshold + ROUNDING) & (seen > 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[at])), pa.array(value[at].view(np.int64)),
                 pa.array(before[at]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * BITMAP_WORDS),
                                          pa.array(bits[text[at]].ravel())),
                 pa.array((cuts[1:] - cuts[:-1])[text[at]])], ["doc", "shingle", "before", "bits", "weight"])

    return texts.select("doc_id", "text").mapInArrow(
        choose, "doc long, shingle long, before double, bits array<long>, weight long")


def pairs_apart(placed: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``doc, centre``: all pairs of different components that can be similar enough.

    ``placed`` has ``doc, component``.  If texts share the parts x and y of their
    weights, their similarity is at most 1 / (1 / x + 1 / y - 1).  So for texts of
    weights v and w, 1 / x + 1 / y is at most k = 1 + 1 / threshold, and the shingles that
    only one of them holds are at most (1 - x) v + (1 - y) w.  That is largest for
    x : y = sqrt(w) : sqrt(v), where it is v + w - (sqrt(v) + sqrt(w))^2 / k.
    """
    asked = texts.join(placed.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
    rare = cut_lineage(rare_shingles(asked, threshold).join(placed, "doc"))
    mixed = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("shingle"))
    rare = cut_lineage(rare.join(mixed, "shingle").withColumn("part", 1 / (1 - F.col("before"))))
    a, b = rare.alias("a"), rare.alias("b")
    most = 1 + 1 / threshold
    different = " + ".join(f"bit_count(a.bits[{k}] ^ b.bits[{k}])" for k in range(BITMAP_WORDS))
    can_be = F.expr(f"{different} <= a.weight + b.weight - power(sqrt(a.weight) + sqrt(b.weight), 2) / {most!r}D + 1e-6")
    return (a.join(b, F.expr("a.shingle = b.shingle and a.component < b.component")
                   & (F.col("a.part") + F.col("b.part") <= most + ROUNDING) & can_be)
            .select(F.col("b.doc").alias("doc"), F.col("a.doc").alias("centre")).distinct())


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, passes: int = PASSES) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``doc_id, text``.

    Texts in one class are linked by probability Jaccard similarity of at least
    ``threshold`` on weighted five-word shingles; the class is its smallest
    doc_id and ``kept`` marks the row that carries it.  Texts without a word,
    null ones included, are classes of their own.  Shorter texts than five words
    match only when all words agree.  Rows that repeat a doc_id share its class;
    rows without one are kept with a null class.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    signed = cut_lineage(band_keys(known))
    distinct = signed.groupBy("same").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    members = distinct.select("doc", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1")
    # Tables of ids seldom have more rows than the texts have bands.
    files = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(signed.count() * BANDS / FILE_ROWS))
    members = cut_lineage(members.join(sizes, "bucket"), files)

    # The texts of all bucket members, the only ones that are compared.  The ids are stored
    # first: by their true size Spark sends them to the texts instead of shuffling all texts.
    compared = cut_lineage(members.groupBy("doc").agg(F.sum("count").alias("shared")), files)
    texts = cut_lineage(known.join(compared.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"))

    placed = members.select("doc", "bucket", F.col("doc").alias("component"))
    links, tried = None, None
    for step in range(passes):
        if step:
            left = ranked = placed.join(tried, ["bucket", "doc"], "left_anti")
            order = F.xxhash64("doc", "bucket", F.lit(step))
        else:
            left, ranked, order = placed, placed.join(compared, "doc"), F.col("shared")
        best = F.max_by(F.struct("doc", "component"), F.struct(order, -F.col("doc")))
        centres = cut_lineage(
            ranked.groupBy("bucket")
            .agg(best.alias("best"), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high")
            .select("bucket", F.col("best.doc").alias("centre"), F.col("best.component").alias("home")), files)
        pairs = left.join(centres, "bucket").where("component != home").select("doc", "centre").distinct()
        new = verified(pairs, texts, threshold, files)
        if links is not None and new.isEmpty():
            break
        classes = connected_components(new if links is None else links.union(new), files)
        # One link per text says all that is known, however many centres it was linked to.
        links = classes.where("node != component").select(F.col("node").alias("u"), F.col("component").alias("v"))
        placed = cut_lineage(members.join(classes, members["doc"] == classes["node"], "left")
                             .select("doc", "bucket", F.coalesce("component", "doc").alias("component")), files)
        used = centres.select("bucket", F.col("centre").alias("doc"))
        tried = used if tried is None else tried.union(used)

    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    apart = cut_lineage(placed.join(mixed, "bucket").select("doc", "component").distinct(), files)
    if not apart.isEmpty():
        new = verified(cut_lineage(pairs_apart(apart, texts, threshold), files), texts, threshold, files)
        if not new.isEmpty():
            classes = connected_components(links.union(new), files)
    same = signed.select("doc_id", "same").join(distinct.select("same", "doc"), "same")
    found = (same.join(classes, F.col("doc") == F.col("node"), "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "doc")).alias("class_id")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))
