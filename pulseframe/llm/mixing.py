"""Mixing sources to target weights by repeating or thinning whole documents.

Sizes are summed per source, each source gets a target and so a repetition
rate, and every document is taken ``floor(rate)`` times plus one more copy with
the remaining probability.  That last copy is decided by a seeded hash of the
document id, so reruns agree.  Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.tables import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_RATE = 2.0
# Seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_rate: float = MAX_RATE) -> DataFrame:
    """``source, source_size, target, rate`` for a table of ``source, size``.

    Sources ordered by code point, null last, take ``weights`` in turn.  Together
    they share ``share`` of all sizes by weight; no target exceeds ``max_rate``
    times its source's size, and what that leaves over is shared by weight among
    the others.  In order of room per weight, the sources that reach their limit
    are a prefix, so two running sums give the final level at once.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (totals.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(max_rate))
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"),
                                              F.col("level"))).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")),
                                             F.col("limit")))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                        .otherwise(F.lit(0.0)))
            .select("source", "source_size", "target", "rate"))


def with_source(sizes: DataFrame, figures: DataFrame) -> DataFrame:
    """Add its source's figures to every row; null is a source like any other."""
    figures = figures.withColumnRenamed("source", "of_source")
    return sizes.join(figures, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def drawn(key: Column, seed: Column | int, rate: Column) -> Column:
    """Copies of one document: the whole part of the rate and a draw for the rest."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    uniform = F.pmod(F.xxhash64(key, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_rates(sizes: DataFrame, **options) -> DataFrame:
    """Targets and rates of each source with the hash seed that meets its target best.

    ``sizes`` has ``doc_id, source, size`` and is read twice.
    """
    targets = source_targets(sizes, **options)
    taken = [F.sum(F.col("size") * drawn(F.col("doc_id"), s, F.col("rate"))).alias(f"taken_{s}")
             for s in range(SEEDS)]
    joined = with_source(sizes, targets)
    best = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("error"), F.lit(s).alias("seed"))
        for s in range(SEEDS)]))
    return (joined.groupBy("source", "source_size", "target", "rate").agg(*taken)
            .select("source", "source_size", "target", "rate", best["seed"].alias("seed")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every row; a null text has size 0."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def copies(sizes: DataFrame, **options) -> DataFrame:
    """``sizes`` with its source's figures and how many copies the mix takes of each document.

    Rows that repeat a doc_id share its draw; null ids draw alike.  A source
    without words has target 0 and is not taken.  An empty table gives an empty
    result.
    """
    rates = mixing_rates(sizes, **options)
    return (with_source(sizes, rates)
            .withColumn("copies", drawn(F.col("doc_id"), F.col("seed"), F.col("rate"))))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as many times as its source's rate asks.

    All columns of ``docs`` are kept.  The sizes are stored once; the texts are
    read again and never shuffled by source.
    """
    rates = cut_lineage(mixing_rates(cut_lineage(document_sizes(docs)), **options))
    rates = rates.select("source", "rate", "seed")
    rows = docs.select(F.struct("*").alias("doc"))
    times = drawn(F.col("doc.doc_id"), F.col("seed"), F.col("rate")).cast("int")
    return (rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
            .select(F.explode(F.array_repeat("doc", times)).alias("doc")).select("doc.*"))
