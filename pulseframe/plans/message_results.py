"""Per-message results of the ECG topic computed as a batch over stored messages.

This is the table the streaming jobs maintain (one row per distinct ECG
message with status, HR, HRV, stress, risk and the paired BP pressure),
built here with window functions over the whole stored input.  Reports over
the message results read it; the streaming jobs must reproduce it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BP_TOPIC, ECG_TOPIC
from ..operators.features import analyze_frames
from ..operators.variability import add_variability_chunked
from ..sources.messages import decoded, dedupe
from .messages import messages

# Width of the time buckets used to pair ECG and BP messages; it must be at
# least the pairing window so a partner lies in the same or a neighbouring
# bucket.
PAIR_BUCKET_SECONDS = 5

# Offsets per chunk of a sender's history: the unit of parallel work when one
# sender holds a large share of all messages.
OFFSET_BLOCK = 1 << 12


def message_order() -> list[str]:
    """A sender's frames are ordered by partition, then offset."""
    return ["partition", "offset"]


def analysed_ecg(msgs: DataFrame) -> DataFrame:
    """Every distinct ECG message analysed; copies are removed from the small results."""
    ecg = decoded(msgs.where(F.col("topic") == ECG_TOPIC))
    analysed = analyze_frames(ecg, samples="samples", malformed=F.col("reason").isNotNull(),
                              drop=("samples", "value", "z", "extrema"))
    return dedupe(analysed).withColumn("subject_key", F.col("key"))


def ecg_results(msgs: DataFrame) -> DataFrame:
    """Status, HR, HRV, stress and risk for every distinct ECG message."""
    return with_history(analysed_ecg(msgs))


def with_history(frames: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Add HRV and stress to analysed ECG messages, one row per message, in each sender's order.

    ``start`` holds the state of senders with earlier messages: ``subject_key``,
    ``history``, ``prev_hrv`` and ``counter``.
    """
    ok = F.col("status") == "ok"
    frames = frames.withColumn("_block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    scored = add_variability_chunked(
        frames, ["subject_key"], ["partition", "_block"], ["offset"], ok, start=start
    ).drop("_block")
    return scored.withColumn("hr", F.when(ok, F.col("hr")))


def nearest_bp(msgs: DataFrame) -> DataFrame:
    """Each ECG message's nearest BP message of the same key within the pairing window."""
    pressures = bp_pressure(msgs.where(F.col("topic") == BP_TOPIC))
    return nearest_pressure(dedupe(msgs.where(F.col("topic") == ECG_TOPIC)),
                            pressures.dropDuplicates(["partition", "offset"]))


def bp_pressure(bp: DataFrame) -> DataFrame:
    """Systolic and diastolic pressure of each BP message."""
    values = F.filter("samples", lambda v: v.isNotNull())
    return decoded(bp).select("key", "partition", "offset", "timestamp",
                              F.array_max(values).alias("systolic"), F.array_min(values).alias("diastolic"))


def nearest_pressure(ecg: DataFrame, bp: DataFrame, window_seconds: float = 2.5) -> DataFrame:
    """Each ECG message with the nearest pressure of its key within ``window_seconds``.

    ``gap`` is the microseconds between the two; it and the pressure's columns are
    null without a partner.

    Both sides get a time bucket; a BP message is copied to every bucket its
    window touches, so the join is an equi-join on (key, bucket) and no
    sender's messages are paired all against all.
    """
    width = PAIR_BUCKET_SECONDS
    ecg = ecg.select(
        "key", "partition", "offset", "timestamp",
        F.floor(F.unix_micros("timestamp") / F.lit(width * 1_000_000)).alias("bucket"),
    )
    us = F.unix_micros("timestamp")
    half = int(window_seconds * 1_000_000)
    bp = bp.where("key is not null").select(
        F.col("key").alias("bp_key"), F.col("partition").alias("bp_partition"),
        F.col("offset").alias("bp_offset"), F.col("timestamp").alias("bp_ts"), "systolic", "diastolic",
        F.explode(F.sequence(F.floor((us - half) / F.lit(width * 1_000_000)),
                             F.floor((us + half) / F.lit(width * 1_000_000)))).alias("bp_bucket"),
    )
    gap = F.abs(F.unix_micros("bp_ts") - F.unix_micros("timestamp"))
    pairs = ecg.join(
        bp,
        (F.col("key") == F.col("bp_key")) & (F.col("bucket") == F.col("bp_bucket"))
        & (F.abs(F.unix_micros("bp_ts") - F.unix_micros("timestamp")) <= half),
        "left",
    )
    best = pairs.groupBy("key", "partition", "offset", "timestamp").agg(
        F.min_by(
            F.struct(gap.alias("gap"), "bp_partition", "bp_offset", "systolic", "diastolic"),
            F.struct(F.coalesce(gap, F.lit(1 << 62)), F.col("bp_partition"), F.col("bp_offset")),
        ).alias("b")
    )
    return best.select("key", "partition", "offset", "timestamp", "b.*")


STORE_COLUMNS = (
    "subject_key", "partition", "offset", "timestamp", "status", "hr", "hrv_ms", "stress",
    "risk", "systolic", "diastolic",
)


def stored_results(msgs: DataFrame) -> DataFrame:
    """The full per-message result table: analysis joined with the paired pressure."""
    res = ecg_results(msgs)
    bp = nearest_bp(msgs).select("partition", "offset", "systolic", "diastolic")
    return res.join(bp, ["partition", "offset"], "left")


def message_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_results(messages(spark, data_dir)).select(*STORE_COLUMNS)
