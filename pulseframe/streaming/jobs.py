"""Streaming jobs over the message topics, run over everything available.

Each job reads the stored message files as a stream (as it would read Kafka),
analyses every message on its own and appends small rows to a sink.  Copies of a
message are merged by topic position when the sink is read, and history that
depends on a sender's order is computed from the merged rows, so the results do
not depend on how the input was cut into micro-batches or how late it came.

All jobs take ``folder``, which holds their sinks and checkpoints: a rerun with
the same folder reads only new messages.  Without one a new folder is used.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import RISK_FLAGS
from ..operators.events import Event, check_events, find_events
from ..plans.message_results import STORE_COLUMNS
from ..sources.messages import MESSAGE_SCHEMA
from ..tables import cut_lineage, work_dir
from . import expiry, pressures
from . import stages as P
from .arrivals import add_messages
from .results import FRAME_COLUMNS, PART_OFFSETS, PUBLISHED, RESULTS, SENDERS, add_frames
from .store import PART, Store, part_of

# A table is one file or a folder of files; this pattern matches either, and a
# stream reads what it matches.
MESSAGE_FILES = "vital_messages.parque[t]"


def _source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return P.message_stream(spark, os.path.join(data_dir, MESSAGE_FILES), max_files_per_trigger)


def _sink(folder: str | None, name: str) -> str | None:
    return folder and os.path.join(folder, name)


def read_message_stream(spark: SparkSession, data_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The message topics as a stream, each delivered message once; see ``streaming.arrivals``."""
    base = folder or work_dir(spark, "messages")
    store = Store(spark, os.path.join(base, "tables"))
    P.run_batches(_source(spark, data_dir, max_files_per_trigger), lambda batch: add_messages(store, batch),
                  os.path.join(base, "checkpoint"))
    return store.read("messages", MESSAGE_SCHEMA)


def analysed_frames(spark: SparkSession, data_dir: str, folder: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every ECG message through the frame analysis; one row per message."""
    frames = P.analysed_messages(_source(spark, data_dir, max_files_per_trigger)).select(*FRAME_COLUMNS)
    sink = P.run_to_parquet(frames, "frames", folder=_sink(folder, "frames"))
    return spark.read.parquet(sink).dropDuplicates(["partition", "offset"])


def follow_results(spark: SparkSession, data_dir: str, folder: str | None = None,
                   max_files_per_trigger: int | None = None, publish: bool = False) -> Store:
    """Take all new ECG messages into the result tables under ``folder``; see ``streaming.results``."""
    base = folder or work_dir(spark, "results")
    store = Store(spark, os.path.join(base, "tables"))
    frames = P.analysed_messages(_source(spark, data_dir, max_files_per_trigger)).select(*FRAME_COLUMNS)
    P.run_batches(frames, lambda batch: add_frames(store, batch, publish), os.path.join(base, "checkpoint"))
    return store


def vitals(spark: SparkSession, data_dir: str, folder: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Every ECG message's result with its sender's history up to it."""
    return follow_results(spark, data_dir, folder, max_files_per_trigger).read("results", RESULTS)


def stream_vitals(spark: SparkSession, data_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Heart rate and variability of every ECG message."""
    return vitals(spark, data_dir, folder, max_files_per_trigger).select(
        "subject_key", "partition", "offset", "timestamp", "status", "hr", "hrv_samples", "hrv_ms"
    )


def stream_stress(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stress index of every usable ECG message."""
    return vitals(spark, data_dir, folder).where(F.col("status") == "ok").select(
        "subject_key", "partition", "offset", "hrv_samples", "counter", "stress"
    )


def stress_state_snapshot(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each sender's state after the whole input."""
    return follow_results(spark, data_dir, folder).read("senders", SENDERS).select(
        "subject_key", F.coalesce("state.history", F.array().cast("array<int>")).alias("history"),
        "state.prev_hrv", F.coalesce("state.counter", F.lit(0)).alias("counter"),
        F.col("last.partition").alias("last_partition"), F.col("last.offset").alias("last_offset"))


def stream_subject_state_expiry(spark: SparkSession, data_dir: str, folder: str | None = None,
                                idle_seconds: int = 1800, max_files_per_trigger: int | None = None) -> DataFrame:
    """States of senders that sent nothing for more than ``idle_seconds``, as they were when they ended."""
    base = folder or work_dir(spark, "expiry")
    store = Store(spark, os.path.join(base, "tables"))
    frames = P.analysed_messages(_source(spark, data_dir, max_files_per_trigger)).select(*expiry.FRAME_COLUMNS)
    P.run_batches(frames, lambda batch: expiry.add_frames(store, batch, idle_seconds), os.path.join(base, "checkpoint"))
    return store.read("expired", expiry.STATES).select(
        "subject_key", "first_ts", "last_ts", "messages", F.coalesce("history", F.array().cast("array<int>")).alias("history"),
        "prev_hrv", F.coalesce("counter", F.lit(0)).alias("counter"))


def stream_risk(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Heart risk of every ECG message from its own frame."""
    return analysed_frames(spark, data_dir, folder).select(
        "subject_key", "partition", "offset", "status", "risk", *RISK_FLAGS)


def stream_batch_counts(spark: SparkSession, data_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Record and non-empty partition counts of each micro-batch, written by batch id."""
    base = folder or work_dir(spark, "batch-counts")
    target = f"{base}/data"

    def record(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("topic", "partition").alias("partitions"),
        ).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "records", "partitions")
        counts.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = _source(spark, data_dir, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(record)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).select("batch_id", "records", "partitions")


def stream_ecg_abp_join(spark: SparkSession, data_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None,
                        lateness_seconds: int = pressures.LATENESS_SECONDS) -> DataFrame:
    """Each ECG message with the nearest BP message of its sender within 2.5 seconds.

    Messages later than ``lateness_seconds`` find their partner too; see ``streaming.pressures``.
    """
    base = folder or work_dir(spark, "pressures")
    store = Store(spark, os.path.join(base, "pressures"))
    pressures.follow_pressures(store, _source(spark, data_dir, max_files_per_trigger),
                               os.path.join(base, "pressure-checkpoints"), lateness_seconds)
    return pressures.paired(store)


def store_results(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A table of every ECG message's result with its pressure, one row per message.

    Rows are put in place by partition and offset: a run rewrites only those ranges of
    offsets in which a result is new or has changed.
    """
    base = folder or work_dir(spark, "stored-results")
    pressure = stream_ecg_abp_join(spark, data_dir, base).select("partition", "offset", "systolic", "diastolic")
    results = vitals(spark, data_dir, base).join(pressure, ["partition", "offset"], "left")
    results = cut_lineage(results.select(*STORE_COLUMNS, part_of("partition", "block")))
    table = Store(spark, os.path.join(base, "stored"))
    schema = results.drop(PART).schema
    changed = results.drop(PART).exceptAll(table.read("results", schema)) if table.parts("results") else results
    parts = changed.join(results.select("partition", "offset", F.col(PART).alias("in")), ["partition", "offset"])
    touched = parts.select(F.col("in").alias(PART)).distinct()
    if not touched.isEmpty():
        table.commit(results=results.join(touched, PART))
    return table.read("results", schema)


DEFAULT_EVENTS = (
    Event("racing_risk", (("hr", ">", 85), ("risk", ">=", 0.2)), min_frames=2),
    Event("strained_pressure", (("systolic", ">=", 140), ("stress", ">=", 0.2))),
    Event("slow_uneven", (("hr", "<", 55), ("hrv_ms", ">", 100)), min_frames=2),
)


def defined_events(spark: SparkSession, data_dir: str, folder: str | None = None,
                   events: Sequence[Event] = DEFAULT_EVENTS) -> DataFrame:
    """Runs of ECG messages that meet the conditions of a user's event definitions, kept as a table."""
    check_events(events)
    base = folder or work_dir(spark, "events")
    usable = store_results(spark, data_dir, base).where("status = 'ok'")
    usable = usable.withColumn("block", F.floor(F.col("offset") / F.lit(PART_OFFSETS)))
    found = find_events(usable, events, ["partition", "block"], ["offset"]).select(
        "event", "subject_key", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"), F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"), F.col("first.timestamp").alias("first_ts"),
        F.col("last.timestamp").alias("last_ts"), "frames")
    table = Store(spark, os.path.join(base, "events"))
    table.commit(gone={"events": table.parts("events")}, events=found.withColumn(PART, F.to_date("first_ts").cast("string")))
    return table.read("events", found.schema)


def publish_results(spark: SparkSession, data_dir: str, folder: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Every ECG message's result as a keyed JSON message.

    The message table under ``folder`` gets each result once, when its message
    comes in.  A late message can change its sender's later results; those are sent
    again, and the last one sent for a message counts.
    """
    sent = follow_results(spark, data_dir, folder, max_files_per_trigger, publish=True).read("published", PUBLISHED)
    last = sent.groupBy("partition", "offset").agg(F.max_by(F.struct(*sent.columns), "sent").alias("m"))
    return _as_messages(last.select("m.*"))


def _as_messages(results: DataFrame) -> DataFrame:
    return results.select(
        F.col("subject_key").alias("key"),
        F.to_json(
            F.struct("partition", "offset", "status", "hr", "hrv_ms", "stress", "risk"),
            {"ignoreNullFields": "false"},
        ).alias("value"),
    )


def _report_line():
    """A message's stress and heart risk as readable text, or a notice that it was skipped."""
    text = F.format_string("Stress Index is:%.1f Heart Risk is:%.3f", F.round("stress", 1), F.round("risk", 3))
    return F.when(F.col("status") == "ok", text).otherwise("Invalid Window, Skipped")


def stream_report(spark: SparkSession, data_dir: str, folder: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One readable line for every ECG message, settled for any order of arrival."""
    return vitals(spark, data_dir, folder, max_files_per_trigger).select(
        "subject_key", "partition", "offset", _report_line().alias("line"))


def start_report(spark: SparkSession, data_dir: str, folder: str, every: str = "5 seconds",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep writing the lines of new ECG messages as text under ``folder/lines`` until stopped.

    The live form of ``stream_report``: it looks for messages ``every`` so often
    and resumes from ``folder/checkpoint``.  Stress follows the order of arrival,
    and each partition's messages must arrive in offset order, as topics deliver them.
    """
    results = P.with_state(P.analysed_messages(_source(spark, data_dir, max_files_per_trigger)))
    return (results.select(_report_line().alias("value")).writeStream.format("text")
            .option("path", os.path.join(folder, "lines"))
            .option("checkpointLocation", os.path.join(folder, "checkpoint"))
            .trigger(processingTime=every).start())


def stream_hr_minute_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per sender and one-minute event-time window: messages, usable frames, HR statistics."""
    ok = F.col("status") == "ok"
    return analysed_frames(spark, data_dir, folder).groupBy("subject_key", F.window("timestamp", "1 minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("ok_frames"),
        F.avg(F.when(ok, F.col("hr"))).alias("mean_hr"),
        F.min(F.when(ok, F.col("hr"))).alias("min_hr"),
        F.max(F.when(ok, F.col("hr"))).alias("max_hr"),
    ).select("subject_key", F.col("window.start").alias("window_start"), "messages", "ok_frames",
             "mean_hr", "min_hr", "max_hr")


def latest_vitals_per_sender(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """A table of each sender's latest usable HR, stress and risk, one row per sender."""
    senders = follow_results(spark, data_dir, folder).read("senders", SENDERS)
    return senders.where("ok is not null").select("subject_key", "ok.*", "last_seen")


def start_kafka_results(spark: SparkSession, bootstrap_servers: str, topics: str,
                        results_topic: str, checkpoint: str):
    """Run the per-message analysis on Kafka topics and publish results to a Kafka topic.

    The deployed form of ``publish_results``, which runs until stopped: messages
    are read from ``topics`` (ECG and BP frames), each ECG message's status, HR,
    HRV, stress and risk go to ``results_topic`` keyed by the sender.  Needs the
    Spark Kafka connector; returns the running query.
    """
    from ..sources.messages import read_kafka_stream, write_kafka_stream

    messages = read_kafka_stream(spark, bootstrap_servers, topics)
    results = _as_messages(P.with_state(P.analysed_messages(messages)))
    return write_kafka_stream(results, bootstrap_servers, results_topic, checkpoint)
