"""Per-subject history across frames: RR history, HRV (RMSSD) and the stress index.

Only usable frames feed the history.  Rejected frames stay in the table but
sit in their own window partition (the ``is_ok`` key) and get nulls, so the
frame table is neither filtered and re-joined nor scanned twice.  The rows
that enter the subject exchange are small: an RR array and a few scalars,
never sample arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import HRV_DROP_RATIO, MS_PER_SAMPLE, RR_HISTORY
from ..tables import cut_lineage
from .ordering import join_null_safe


def rmssd(history: str) -> Column:
    """Root mean square of successive differences of an int array; null below 2 values."""
    return F.expr(
        f"""if(size({history}) < 2, cast(null as double),
              sqrt(aggregate(sequence(1, size({history}) - 1), 0D,
                     (acc, i) -> acc + cast({history}[i] - {history}[i - 1] as double)
                                     * cast({history}[i] - {history}[i - 1] as double))
                   / (size({history}) - 1)))"""
    )


def stress_from_counter(counter: Column) -> Column:
    """``least(counter, 10) / 10``; null when the counter is null."""
    return F.when(counter.isNotNull(), F.least(counter, F.lit(10)) / F.lit(10.0))


def add_variability(df: DataFrame, key: list[str], order: list[str], ok: Column,
                    rr: str = "rr", history_len: int = RR_HISTORY) -> DataFrame:
    """Add ``history``, ``hrv_samples``, ``hrv_ms``, ``counter`` and ``stress``.

    ``key`` names the subject columns and ``order`` the columns that order a
    subject's frames.  For usable frames (``ok``):

    * ``history``: the last ``history_len`` values of the concatenated RR
      arrays of the subject's usable frames up to and including this one.
      Every usable frame adds at least one value, so the last
      ``history_len`` rows always suffice.
    * ``hrv_samples``: RMSSD of the history; ``hrv_ms`` in milliseconds.
    * ``counter``: starts at 0 and steps +1 when HRV falls below
      ``HRV_DROP_RATIO`` times the previous frame's HRV (0 before the first
      frame), else -1, never below 1.  With ``S`` the running sum of steps,
      ``counter = 1 + S - min(S so far)``, which needs only running window
      aggregates instead of a row-by-row recurrence.
    * ``stress = least(counter, 10) / 10``.

    Other frames get nulls and change nothing.
    """
    df = df.withColumn("_is_ok", F.coalesce(ok, F.lit(False)))
    part = [*key, "_is_ok"]
    w = Window.partitionBy(*part).orderBy(*order)
    recent = w.rowsBetween(-(history_len - 1), Window.currentRow)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    joined = F.flatten(F.collect_list(rr).over(recent))
    df = df.withColumn("_joined", joined).withColumn(
        "history",
        F.when(
            F.col("_is_ok"),
            F.slice("_joined", F.greatest(F.lit(1), F.size("_joined") - (history_len - 1)), history_len),
        ),
    ).drop("_joined")
    df = df.withColumn("hrv_samples", F.when(F.col("_is_ok"), rmssd("history")))
    df = df.withColumn("hrv_ms", F.col("hrv_samples") * F.lit(MS_PER_SAMPLE))
    prev = F.lag("hrv_samples", 1, 0.0).over(w)
    step = F.when(F.col("hrv_samples") < F.lit(HRV_DROP_RATIO) * prev, 1).otherwise(-1)
    df = df.withColumn("_step", step).withColumn("_s", F.sum("_step").over(running))
    df = df.withColumn("_smin", F.min("_s").over(running))
    counter = (F.lit(1) + F.col("_s") - F.col("_smin")).cast("int")
    df = df.withColumn("counter", F.when(F.col("_is_ok"), counter))
    df = df.withColumn("stress", stress_from_counter(F.col("counter")))
    return df.drop("_step", "_s", "_smin", "_is_ok")


def _last(arr: str, n: int) -> Column:
    return F.slice(arr, F.greatest(F.lit(1), F.size(arr) - (n - 1)), n)


def add_variability_chunked(df: DataFrame, key: list[str], chunk: list[str], within: list[str],
                            ok: Column, rr: str = "rr", history_len: int = RR_HISTORY,
                            start: DataFrame | None = None) -> DataFrame:
    """``add_variability`` with a subject's frames split into ordered chunks.

    ``start`` continues from earlier frames that are not in ``df``: for each
    subject that has some, the ``key`` columns and the ``history``, ``prev_hrv``
    and ``counter`` after the last of them.

    A subject's order is ``chunk`` then ``within`` (for uploads: recording,
    then frame number).  Frame rows are exchanged on (subject, chunk), so a
    subject with a large share of all frames is spread over many tasks; only
    one small row per chunk goes through the per-subject windows:

    1. per chunk, the tail of its RR concatenation; a window over the chunk
       rows gives each chunk the history carried in from earlier chunks and
       the HRV it starts after;
    2. per frame, history, HRV and the chunk-local running sum ``P`` and
       running minimum ``M`` of the stress steps;
    3. the counter entering a chunk follows ``c_out = max(A, c_in + B)`` with
       ``A = 1 + P_end - M_end`` and ``B = P_end``; with ``Q`` the running sum
       of ``B`` this is ``c_out = Q + max(0, running max(A - Q))``, again a
       window over chunk rows (0 stands for the counter at the start); inside the chunk
       ``counter = max(c_in + P, 1 + P - M)``.

    Results equal ``add_variability`` on the same order.  The frame rows are
    checkpointed once (an eager job) before the two passes.
    """
    L = history_len
    base = df.withColumn("_is_ok", F.coalesce(ok, F.lit(False)))
    subj = [*key, "_is_ok"]
    kc = [*subj, *chunk]
    # The frame rows feed both the chunk summaries and the per-frame pass;
    # materialising them once (small rows, no sample arrays) keeps the
    # upstream analysis from running twice and bounds recomputation after a
    # lost executor.
    base = cut_lineage(base)

    cells = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in within], F.col(rr).alias("_rr"))))
    tails = base.groupBy(*kc).agg(cells.alias("_cells")).withColumn(
        "_all", F.flatten(F.transform("_cells", lambda c: c["_rr"]))
    ).withColumn("_tail", _last("_all", L)).drop("_cells", "_all")
    wk = Window.partitionBy(*subj).orderBy(*chunk)
    if start is None:
        tails = tails.withColumns({"_h0": F.array().cast("array<int>"), "_prev0": F.lit(0.0), "_c0": F.lit(0)})
    else:
        tails = join_null_safe(tails, start.select(
            *key, F.col("history").alias("_h0"), F.col("prev_hrv").alias("_prev0"), F.col("counter").alias("_c0")
        ), key, "left").withColumns({"_h0": F.coalesce("_h0", F.array().cast("array<int>")),
                                     "_c0": F.coalesce("_c0", F.lit(0))})
    earlier = F.flatten(F.collect_list("_tail").over(wk.rowsBetween(-L, -1)))
    tails = (
        tails.withColumn("_carry_all", F.concat("_h0", earlier))
        .withColumn("_carry", _last("_carry_all", L))
        .withColumn("_end_all", F.concat("_carry", "_tail"))
        .withColumn("_end", _last("_end_all", L))
        .withColumn("_end_hrv", rmssd("_end"))
        .withColumn("_prev_in", F.coalesce(F.lag("_end_hrv", 1).over(wk), "_prev0", F.lit(0.0)))
        .select(*kc, "_carry", "_prev_in", "_c0")
    )

    wc = Window.partitionBy(*kc).orderBy(*within)
    run_c = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = join_null_safe(base, tails, kc)
    f = f.withColumn("_local", F.flatten(F.collect_list(rr).over(wc.rowsBetween(-(L - 1), 0))))
    f = f.withColumn("_hist_all", F.concat("_carry", "_local")).withColumn(
        "history", F.when(F.col("_is_ok"), _last("_hist_all", L))
    ).drop("_local", "_hist_all", "_carry")
    f = f.withColumn("hrv_samples", F.when(F.col("_is_ok"), rmssd("history")))
    prev = F.when(F.row_number().over(wc) == 1, F.col("_prev_in")).otherwise(
        F.lag("hrv_samples", 1).over(wc)
    )
    f = f.withColumn("_step", F.when(F.col("hrv_samples") < F.lit(HRV_DROP_RATIO) * prev, 1)
                     .otherwise(-1))
    f = f.withColumn("_p", F.sum("_step").over(run_c))
    f = f.withColumn("_m", F.min("_p").over(run_c))

    ends = f.groupBy(*kc).agg(F.max_by(F.struct("_p", "_m", "_c0"), F.struct(*within)).alias("_e"))
    run_k = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        ends.select(*kc, (F.lit(1) + F.col("_e._p") - F.col("_e._m")).alias("_a"),
                    F.col("_e._p").alias("_b"), F.col("_e._c0").alias("_c0"))
        .withColumn("_q", F.sum("_b").over(run_k))
        .withColumn("_g", F.max(F.col("_a") - F.col("_q")).over(run_k))
        .withColumn("_out", F.col("_q") + F.greatest("_c0", "_g"))
        .withColumn("_c_in", F.coalesce(F.lag("_out", 1).over(wk), "_c0"))
        .select(*kc, "_c_in")
    )
    f = join_null_safe(f.drop("_c0"), ends, kc)
    counter = F.greatest(F.col("_c_in") + F.col("_p"), F.lit(1) + F.col("_p") - F.col("_m"))
    f = f.withColumn("counter", F.when(F.col("_is_ok"), counter.cast("int")))
    f = f.withColumn("hrv_ms", F.col("hrv_samples") * F.lit(MS_PER_SAMPLE))
    f = f.withColumn("stress", stress_from_counter(F.col("counter")))
    return f.drop("_prev_in", "_step", "_p", "_m", "_c_in", "_is_ok")
