"""Near-duplicate vectors by spherical-cap filters.

Filters are directions that many vectors can point towards.  They are the sums
of one short code per block of coordinates, after a random rotation, so a
vector's scores with all of them follow from its scores with few codes.  Each
vector goes to every filter in whose cap it lies, near vectors share some of
them, and only vectors of one filter are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.components import connected_components
from pulseframe.tables import cut_lineage

THRESHOLD = 0.93
ROTATIONS = 4
CODES = 64  # per block; a rotation has CODES * CODES filters
# A cap is as high as this many of a rotation's filters reach around a vector.
FILTERS_EACH = 5
# Vectors of one filter that are compared at once; larger filters are split.
BLOCK = 1500


def _codebooks(dims: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each rotation, two matrices that give a vector's scores with both blocks' codes."""
    rng, books = np.random.default_rng(20), []
    for _ in range(ROTATIONS):
        turn, _ = np.linalg.qr(rng.normal(size=(dims, dims)))
        blocks = []
        for part in np.array_split(np.arange(dims), 2):
            codes = rng.normal(size=(max(len(part), 1), CODES))
            codes /= np.linalg.norm(codes, axis=0)
            blocks.append(turn[:, part] @ codes[:len(part)])
        books.append(tuple(blocks))
    return books


def cap_filters(vectors: np.ndarray) -> np.ndarray:
    """Sorted filter numbers of unit vectors, ``ROTATIONS * FILTERS_EACH`` for each."""
    found = []
    for k, (left, right) in enumerate(_codebooks(vectors.shape[1])):
        scores = ((vectors @ left)[:, :, None] + (vectors @ right)[:, None, :]).reshape(len(vectors), -1)
        nearest = np.argpartition(-scores, FILTERS_EACH - 1, axis=1)[:, :FILTERS_EACH]
        found.append(nearest + k * CODES * CODES)
    return np.sort(np.concatenate(found, axis=1), axis=1).astype(np.int32)


def local_components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the least node it reaches by the links ``i, j``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys from sorted batches, one table for each key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _bucket_links(rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vectors of one filter that link: their id, number of links, least id they reach.

    A pair counts only in the first filter that both vectors share.
    """
    this, low, high = (rows.column(k)[0].as_py() for k in ("filter", "low", "high"))
    unit, own = _matrix(rows.column("unit"), np.float64), rows.column("own").to_numpy()
    a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
    i, j = np.nonzero(unit[a] @ unit[b].T >= threshold)
    i, j = a[i], b[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    if not len(i):
        return (np.zeros(0, np.int64),) * 3
    filters, first = _matrix(rows.column("filters"), np.int32), np.ones(len(i), dtype=bool)
    for start in range(0, len(i), 50_000):
        part = slice(start, start + 50_000)
        p, q = filters[i[part]], filters[j[part]]
        for k in range(p.shape[1]):
            first[part] &= ~((p[:, k:k + 1] == q) & (q < this)).any(axis=1)
    i, j = i[first], j[first]
    order = np.argsort(rows.column("first_id").to_numpy(), kind="stable")
    ids, copies = (rows.column(c).to_numpy()[order] for c in ("first_id", "copies"))
    place = np.argsort(order)
    i, j = place[i], place[j]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root, has = ids[local_components(len(ids), i, j)], links > 0
    return ids[has], links[has].astype(np.int64), root[has]


def _usable(embedding) -> F.Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Rows of one label with cosine similarity at or above ``threshold`` are
    linked.  ``component_id`` is the least vec_id reachable by links and
    ``kept`` marks the row that carries it.  A null label and an embedding that
    is null, empty, all zero or holds null or non-finite values link with
    nothing; vectors of different lengths do not link either.  Rows that repeat
    a vec_id count as vectors of their own.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    keyed = rows.withColumn("key", F.when(
        F.col("label").isNotNull() & _usable(F.col("embedding")),
        F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))))
    # Equal vectors are one from here on; their number comes back in the counts of links.
    texts = cut_lineage(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pandas()
                for dims, same in part.groupby(part["embedding"].str.len()):
                    x = np.stack(same["embedding"])
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    filters = cap_filters(x)
                    n, k = filters.shape
                    column = lambda values: pa.array(np.repeat(values, k))
                    yield pa.RecordBatch.from_arrays(
                        [column(same["first_id"].to_numpy()), column(same["copies"].to_numpy()),
                         column(same["label"].to_numpy()), pa.array(np.full(n * k, dims, np.int32)),
                         pa.array(filters.ravel()),
                         pa.array([u for u in map(np.ndarray.tobytes, x) for _ in range(k)], pa.binary()),
                         pa.array([u for u in map(np.ndarray.tobytes, filters) for _ in range(k)], pa.binary())],
                        ["first_id", "copies", "label", "dims", "filter", "unit", "filters"])

    label_type = texts.schema["label"].dataType.simpleString()
    spread_rows = texts.select("first_id", "copies", "label", "embedding").mapInArrow(
        spread, f"first_id long, copies long, label {label_type}, dims int, filter int, unit binary, filters binary")
    bucket = ["label", "dims", "filter"]
    # Filters with more rows than one comparison takes are cut into blocks; a row then meets every block.
    blocks = (spread_rows.groupBy(*bucket).count().where("count > 1")
              .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    dealt = (spread_rows.join(blocks, bucket)
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in (_bucket_links(rows, threshold) for rows in _runs(batches, [*bucket, "low", "high"])):
            if len(out[0]):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), ["first_id", "links", "root"])

    found = cut_lineage(
        dealt.select(*bucket, "low", "high", "own", "first_id", "copies", "unit", "filters")
        .repartition(*bucket, "low", "high").sortWithinPartitions(*bucket, "low", "high")
        .mapInArrow(compare, "first_id long, links long, root long"))
    classes = connected_components(found.select(F.col("first_id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    linked = (texts.select("key", "first_id", "copies").join(links, "first_id", "left")
              .join(classes, F.col("first_id") == F.col("node"), "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    return (keyed.select("vec_id", "key").join(linked, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


