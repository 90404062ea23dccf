"""Reports over the per-message results of the ECG stream.

They read the result table (one row per distinct ECG message) and use
windows, sessions and runs per sender; a null sender key counts as one
sender.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import MS_PER_SAMPLE
from ..functions.timeparts import utc_hour
from ..operators.episodes import label_runs
from ..operators.ordering import join_null_safe
from ..tables import cut_lineage, persist, work_dir
from .message_results import (
    OFFSET_BLOCK, analysed_ecg, message_order, message_results, messages,
)


def _ok():
    return F.col("status") == "ok"


def block_of_offset():
    """Offset block of a message: with the partition, the chunk unit of a sender's order."""
    return F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)).alias("_block")


def blocked_order() -> list[str]:
    return ["partition", "_block", "offset"]


def hr_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean HR per sender over five-minute windows sliding by one minute."""
    res = message_results(spark, data_dir).where(_ok())
    return res.groupBy("subject_key", F.window("timestamp", "5 minutes", "1 minute")).agg(
        F.count(F.lit(1)).alias("ok_frames"), F.avg("hr").alias("mean_hr")
    ).select("subject_key", F.col("window.start").alias("window_start"), "ok_frames", "mean_hr")


def sender_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Sessions of each sender's messages, split by silences longer than ``gap_seconds``."""
    res = message_results(spark, data_dir).select("subject_key", "partition", "offset",
                                                   "timestamp", "status", "hr")
    return sessions(res, gap_seconds)


def sessions(res: DataFrame, gap_seconds: int) -> DataFrame:
    """Split each sender's messages, in time order, at gaps over ``gap_seconds``.

    The work is chunked by hour: each (sender, hour) finds its gaps in
    parallel, a window over one row per hour supplies the previous hour's
    last capture time and the number of sessions started before, so a busy
    sender is not one task.
    """
    kc = ["subject_key", "_hour"]
    rows = cut_lineage(res.withColumn("_hour", utc_hour(F.col("timestamp"))).repartition(*kc))
    wc = Window.partitionBy(*kc).orderBy("timestamp", "partition", "offset")
    gap = F.unix_micros("timestamp") - F.unix_micros(
        F.coalesce(F.lag("timestamp").over(wc), F.col("_prev_last"))
    )
    hours = rows.groupBy(*kc).agg(F.max("timestamp").alias("_last"))
    wk = Window.partitionBy("subject_key").orderBy("_hour")
    hours = hours.withColumn("_prev_last", F.lag("_last").over(wk)).select(*kc, "_prev_last")
    flagged = join_null_safe(rows, hours, kc).withColumn(
        "_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    )
    flagged = cut_lineage(flagged)
    starts = flagged.groupBy(*kc).agg(F.sum("_new").alias("_k"))
    starts = starts.withColumn(
        "_before", F.coalesce(F.sum("_k").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))
    ).select(*kc, "_before")
    numbered = join_null_safe(flagged, starts, kc).withColumn(
        "_session", F.col("_before") + F.sum("_new").over(
            wc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("subject_key", "_session").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_ok()).alias("ok_frames"),
        F.avg(F.when(_ok(), F.col("hr"))).alias("mean_hr"),
    ).drop("_session")


def tachycardia_episodes(spark: SparkSession, data_dir: str, above: float = 100.0,
                         min_frames: int = 3) -> DataFrame:
    """Runs of at least ``min_frames`` consecutive usable frames with HR above ``above``."""
    ok = message_results(spark, data_dir).where(_ok()).select(
        "subject_key", "partition", "offset", "timestamp", "hr", block_of_offset()
    )
    runs = label_runs(ok, ["subject_key"], blocked_order(), F.col("hr") > above, chunk=2)
    eps = runs.groupBy("subject_key", "run_id").agg(
        F.min(F.struct("partition", "offset", "timestamp")).alias("first"),
        F.max(F.struct("partition", "offset", "timestamp")).alias("last"),
        F.count(F.lit(1)).alias("frames"),
        F.max("hr").alias("max_hr"),
    ).where(F.col("frames") >= min_frames)
    return eps.select(
        "subject_key",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"),
        F.col("first.timestamp").alias("first_ts"),
        F.col("last.timestamp").alias("last_ts"),
        "frames", "max_hr",
    )


def sustained_risk_alerts(spark: SparkSession, data_dir: str, level: float = 0.5,
                          length: int = 3) -> DataFrame:
    """An alert at the ``length``-th consecutive usable frame with risk at or above ``level``."""
    ok = message_results(spark, data_dir).where(_ok()).select(
        "subject_key", "partition", "offset", "timestamp", "risk", block_of_offset()
    )
    order = message_order()
    runs = label_runs(ok, ["subject_key"], blocked_order(), F.col("risk") >= level, chunk=2)
    w = Window.partitionBy("subject_key", "run_id").orderBy(*order)
    ranked = runs.withColumn("_pos", F.row_number().over(w)).withColumn(
        "mean_risk", F.avg("risk").over(w.rowsBetween(-(length - 1), 0))
    )
    alerts = persist(ranked.where(F.col("_pos") == length).select(
        "subject_key", "partition", "offset", "timestamp", "mean_risk"
    ), "risk-alerts")
    publish(alert_messages(alerts), work_dir(spark, "risk-alert-messages"))
    return alerts


def publish(msgs: DataFrame, path: str) -> None:
    """Write keyed messages to a message sink folder (``key``, ``value`` columns)."""
    msgs.select("key", "value").write.mode("append").parquet(path)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as keyed JSON messages for a message sink."""
    return alerts.select(
        F.col("subject_key").alias("key"),
        F.to_json(F.struct("partition", "offset", "timestamp", "mean_risk")).alias("value"),
    )


def hrv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC hour: RR count, SDNN and RMSSD (ms) of usable frames' RR intervals.

    RR intervals are exploded with their position in the frame, so a
    successive difference is only taken within one frame; SDNN uses Spark's
    mergeable sample standard deviation.
    """
    frames = analysed_ecg(messages(spark, data_dir)).where(_ok()).select(
        "subject_key", utc_hour(F.col("timestamp")).alias("hour"),
        F.transform("rr", lambda v: v.cast("double") * MS_PER_SAMPLE).alias("rr_ms"),
    )
    values = frames.select(
        "subject_key", "hour", "rr_ms", F.posexplode("rr_ms").alias("i", "v")
    ).withColumn(
        "d2", F.when(F.col("i") > 0, F.pow(F.col("v") - F.col("rr_ms")[F.col("i") - 1], 2))
    )
    agg = values.groupBy("subject_key", "hour").agg(
        F.count("v").alias("rr_count"),
        F.stddev_samp("v").alias("sdnn"),
        F.sum("d2").alias("sd2"),
        F.count("d2").alias("n_diff"),
    )
    return agg.select(
        "subject_key", "hour", "rr_count",
        F.when(F.col("rr_count") >= 2, F.col("sdnn")).alias("sdnn"),
        F.when(F.col("n_diff") > 0, F.sqrt(F.col("sd2") / F.col("n_diff"))).alias("rmssd"),
    )
