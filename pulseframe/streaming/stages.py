"""Streaming analysis of the message topics.

Messages are read with a declared schema and every ECG message is analysed as
one frame by the same projections as the batch jobs.  No watermark is set, so no
message is too late: sinks take the small per-message rows as they come, and
readers merge redelivered copies by their position in the topic.  For live
output a per-subject state operator carries the variability and stress history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..config import ECG_TOPIC
from ..operators.features import analyze_frames
from ..sources.messages import MESSAGE_SCHEMA, decoded
from ..tables import work_dir
from .state import INPUT_COLUMNS, OUTPUT_SCHEMA, STATE_SCHEMA, advance_subject

def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet message files under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def analysed_messages(msgs: DataFrame) -> DataFrame:
    """Each ECG message analysed as one frame at its own length; no state."""
    ecg = decoded(msgs.where(F.col("topic") == ECG_TOPIC))
    analysed = analyze_frames(ecg, samples="samples", malformed=F.col("reason").isNotNull(),
                              drop=("samples", "value", "z", "extrema"))
    return analysed.withColumn("subject_key", F.col("key"))


def with_state(analysed: DataFrame) -> DataFrame:
    """Per-subject HRV and stress through the state store (null keys form one subject)."""
    small = analysed.select(*INPUT_COLUMNS)
    return small.groupBy("subject_key").applyInPandasWithState(
        advance_subject, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_batches(df: DataFrame, take: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Hand everything available to ``take``, one micro-batch after another.

    Each batch is stored first: the stream's own work runs once, and ``take`` gets a
    table of the session that started the stream, whose plans adapt to its size.
    """
    spark = df.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        path = work_dir(spark, "batch")
        batch.write.parquet(path)
        take(spark.read.schema(batch.schema).parquet(path))

    (df.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_to_parquet(df: DataFrame, purpose: str, mode: str = "append",
                   folder: str | None = None, sink: str | None = None, checkpoint: str | None = None) -> str:
    """Run a streaming DataFrame over everything available, into a Parquet folder.

    Returns the sink folder.  A rerun with the same ``folder`` (or the same
    ``sink`` and ``checkpoint``) resumes where the last one stopped; without
    one a new folder in the shared work area is used.
    """
    base = folder or work_dir(df.sparkSession, purpose)
    sink = sink or f"{base}/data"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = (
        df.writeStream.format("parquet").outputMode(mode)
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sink
