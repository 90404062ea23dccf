"""Batch jobs over the message table: decoding, cleaning, quality and rollups.

Every job counts one row per (topic, partition, offset).  Redelivered copies
are removed once a message is reduced to what the job needs, so that JSON
texts are shuffled only where they are the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import BP_TOPIC, ECG_TOPIC, FRAME_LEN, NOMINAL_SAMPLES
from ..functions.timeparts import utc_day, utc_hour
from ..operators.framing import fit_frame_length as fit_length
from ..sources.messages import MESSAGE_KEY, decoded, dedupe, read_message_table
from ..tables import cut_lineage, persist, read_table, table_path

# Offsets per block when finding late messages; a block is the unit of
# parallel work inside one topic partition.
LATE_BLOCK = 1 << 14


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_table(spark, table_path(data_dir, "vital_messages"))


def late_messages(msgs: DataFrame, block: int = LATE_BLOCK) -> DataFrame:
    """Messages captured before some message with a smaller offset in their topic partition.

    ``lateness_us`` is the largest earlier-offset timestamp minus the
    message's own.  A running maximum over one topic partition would put the
    whole partition in one task, so the prefix maximum is computed in two
    levels: a per-block maximum (with a window over the small block table for
    the carry from earlier blocks), then a running maximum inside each block.
    """
    msgs = msgs.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    part = ["topic", "partition"]
    blocks = msgs.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    carry = blocks.withColumn(
        "_carry",
        F.max("_block_max").over(
            Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    inner = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = msgs.withColumn("_prev_max", F.max("timestamp").over(inner))
    joined = within.join(carry, [*part, "_block"], "left")
    earlier = F.greatest("_prev_max", "_carry")
    return (
        joined.withColumn("_earlier", earlier)
        .where(F.col("_earlier") > F.col("timestamp"))
        .withColumn(
            "lateness_us",
            (F.unix_micros("_earlier") - F.unix_micros("timestamp")).cast("bigint"),
        )
        .drop("_block", "_prev_max", "_carry", "_earlier")
    )


# Jobs -------------------------------------------------------------------------


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message position, with how many copies were delivered."""
    msgs = messages(spark, data_dir)
    return msgs.groupBy(*MESSAGE_KEY).agg(
        F.first("timestamp").alias("timestamp"),
        F.first("key", ignorenulls=True).alias("key"),
        F.first("value", ignorenulls=True).alias("value"),
        F.count(F.lit(1)).alias("copies"),
    ).select("topic", "partition", "offset", "timestamp", "key", "value", "copies")


def decode_json_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(dedupe(messages(spark, data_dir))).select(
        "topic", "partition", "offset", "key", "timestamp", "samples", "n_samples"
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot yield a usable frame, with the reason, stored in their own table."""
    bad = (
        decoded(messages(spark, data_dir))
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "key", "timestamp", "reason", "value")
    )
    return persist(dedupe(bad), "quarantine")


def flag_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = dedupe(messages(spark, data_dir).select(*MESSAGE_KEY, "key", "timestamp"))
    return late_messages(msgs).select(
        "topic", "partition", "offset", "key", "timestamp", "lateness_us"
    )


def resolve_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the enrolled subject by exact device key; unknown and keyless rows are marked."""
    msgs = dedupe(messages(spark, data_dir).select(*MESSAGE_KEY, "key"))
    subjects = read_table(spark, data_dir, "subjects", "subject_id", "subject_key")
    joined = msgs.join(subjects, msgs["key"] == subjects["subject_key"], "left")
    resolved = cut_lineage(joined.select(
        "topic", "partition", "offset", "key", "subject_id",
        F.when(F.col("key").isNull(), "no_key")
        .when(F.col("subject_id").isNull(), "unknown")
        .otherwise("known")
        .alias("match"),
    ))
    persist(resolved.where(F.col("match") != "known"), "unresolved-senders")
    return resolved


def fit_frame_length(spark: SparkSession, data_dir: str) -> DataFrame:
    ecg = decoded(dedupe(messages(spark, data_dir).where(F.col("topic") == ECG_TOPIC)))
    return ecg.where(F.col("samples").isNotNull()).select(
        "topic", "partition", "offset", fit_length(F.col("samples"), FRAME_LEN).alias("fitted")
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: copies, lateness, undecodable and off-size frames, missing keys."""
    raw = messages(spark, data_dir)
    rows = raw.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows"))
    distinct = dedupe(decoded(raw).select(*MESSAGE_KEY, "timestamp", "key", "reason", "n_samples"))
    late = late_messages(distinct.select(*MESSAGE_KEY, "timestamp")).select(
        *MESSAGE_KEY, F.lit(True).alias("_late")
    )
    nominal = F.create_map(*[x for t, n in NOMINAL_SAMPLES.items() for x in (F.lit(t), F.lit(n))])
    expected = nominal[F.col("topic")]
    flagged = distinct.join(late, list(MESSAGE_KEY), "left")
    per = flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late").isNotNull()).alias("late"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.count_if(F.col("key").isNull()).alias("null_key"),
        F.count_if(F.col("n_samples") < expected).alias("short"),
        F.count_if(F.col("n_samples") > expected).alias("long"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return rows.join(per, ["topic", "partition"]).select(
        "topic", "partition", "rows", "messages",
        (F.col("rows") - F.col("messages")).alias("redelivered"),
        "late", "malformed", "null_key", "short", "long", "first_ts", "last_ts",
    )


def bp_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC day: BP frames and their mean and extreme pressures."""
    bp = decoded(messages(spark, data_dir).where(F.col("topic") == BP_TOPIC))
    frames = bp.where(F.col("key").isNotNull() & F.col("reason").isNull()).select(
        *MESSAGE_KEY, "key",
        utc_day(F.col("timestamp")).alias("day"),
        F.array_max("samples").alias("systolic"),
        F.array_min("samples").alias("diastolic"),
    )
    return dedupe(frames).groupBy("key", "day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.avg("systolic").alias("mean_systolic"),
        F.avg("diastolic").alias("mean_diastolic"),
        F.max("systolic").alias("max_systolic"),
        F.min("diastolic").alias("min_diastolic"),
    )


def distinct_senders_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct ECG senders per UTC hour from mergeable HLL sketches.

    Sketches hold the distinct keys exactly while they are few and switch to
    an estimate (about 0.8% standard error at the default size) beyond that;
    partial sketches merge across tasks, so no task sees all keys of an hour.
    """
    ecg = messages(spark, data_dir).where(
        (F.col("topic") == ECG_TOPIC) & F.col("key").isNotNull()
    ).select(utc_hour(F.col("timestamp")).alias("hour"), "key", "partition", "offset")
    per_hour = ecg.groupBy("hour").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).alias("senders")
    )
    counts = ecg.select("hour", "partition", "offset").distinct().groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return per_hour.join(counts, "hour").select("hour", "senders", "messages")


def silent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled subjects with no ECG message and no ECG upload."""
    subjects = read_table(spark, data_dir, "subjects", "subject_id", "subject_key", "enrolled_at")
    senders = messages(spark, data_dir).where(
        (F.col("topic") == ECG_TOPIC) & F.col("key").isNotNull()
    ).select(F.col("key").alias("subject_key")).distinct()
    uploaders = read_table(spark, data_dir, "ecg_lines", "subject_id").distinct()
    return subjects.join(senders, "subject_key", "left_anti").join(
        uploaders, "subject_id", "left_anti"
    ).select("subject_id", "subject_key", "enrolled_at")
