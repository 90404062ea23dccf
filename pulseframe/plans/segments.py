"""Analysis of caller-defined stretches of ECG files, each treated as one frame.

A segment names a file and a sample range ``[start, end)``.  Segments are cut at
the borders of 5-second frames, and samples are matched to them by file and
frame, so a sample only meets segments that reach into its frame, however long
the file is.  The matched samples are gathered per segment and run through the
same per-frame analysis as fixed frames, at their own length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FRAME_LEN
from ..operators.features import analyze_frames
from ..operators.variability import add_variability_chunked
from ..sources.ecg_csv import parse_ecg_lines
from ..tables import read_table
from . import recordings as R

SEGMENT_COLUMNS = ("segment_id", "subject_id", "file_name", "start_sample", "end_sample")


def segment_frames(segments: DataFrame, samples: DataFrame) -> DataFrame:
    """Gather each segment's samples in order; ``complete`` tells whether all positions exist.

    ``samples`` may hold repeated copies of a row; they collapse inside the
    segment.  Segments with an empty or reversed range keep a row with no
    samples.
    """
    seg = segments.select(*SEGMENT_COLUMNS)
    frame = F.floor(F.col("sample_no") / F.lit(FRAME_LEN))
    smp = samples.select("file_name", "sample_no", "value", frame.alias("frame"))
    # A range may end long after its file: it is cut where the file ends.
    last = samples.groupBy("file_name").agg(F.max("sample_no").alias("last"))
    first, end = F.greatest("start_sample", F.lit(0)), F.least("end_sample", F.col("last") + 1)
    cut = seg.join(last, "file_name").where(first < end).withColumn(
        "frame", F.explode(F.sequence(F.floor(first / FRAME_LEN), F.floor((end - 1) / FRAME_LEN))))
    matched = cut.join(smp, ["file_name", "frame"]).where(
        (F.col("sample_no") >= F.col("start_sample")) & (F.col("sample_no") < F.col("end_sample"))
    )
    gathered = matched.groupBy("segment_id").agg(
        F.array_sort(F.collect_list(F.struct("sample_no", "value"))).alias("cells")
    )
    cells = F.filter(
        "cells",
        lambda c, i: (i == 0) | (c["sample_no"] != F.col("cells")[i - 1]["sample_no"]),
    )
    per_seg = gathered.select("segment_id", F.transform(cells, lambda c: c["value"]).alias("x"))
    out = seg.join(per_seg, "segment_id", "left").withColumn(
        "x", F.coalesce("x", F.array().cast("array<double>"))
    )
    length = F.col("end_sample") - F.col("start_sample")
    return out.withColumn("n_samples", F.size("x").cast("bigint")).withColumn(
        "complete", (length > 0) & (F.col("n_samples") == length)
    )


def analyze_segment_table(segments: DataFrame, lines: DataFrame) -> DataFrame:
    frames = segment_frames(segments, parse_ecg_lines(lines))
    bad_range = ~F.col("complete")
    analysed = analyze_frames(
        frames, samples="x", malformed=bad_range | F.exists("x", lambda v: v.isNull())
    ).withColumn(
        "status", F.when(bad_range, "bad_range").otherwise(F.col("status"))
    ).drop("x", "z", "extrema")
    ok = F.col("status") == "ok"
    scored = add_variability_chunked(
        analysed, ["subject_id"], ["file_name"], ["start_sample", "segment_id"], ok
    )
    return scored.select(
        "segment_id", "subject_id", "n_samples", "status",
        F.when(ok, F.col("hr")).alias("hr"), "hrv_samples", "stress",
        F.when(ok, F.col("risk")).alias("risk"),
    )


def analyze_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller-defined stretch of an ECG file analysed as one frame of any length."""
    segments = read_table(spark, data_dir, "segments", *SEGMENT_COLUMNS)
    return analyze_segment_table(segments, R.ecg_lines(spark, data_dir))
