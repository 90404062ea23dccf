"""Cutting sample streams into fixed-length frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import FRAME_LEN
from ..functions.parsing import recording_of
from .features import finished


def frame_by_count(samples: DataFrame, w: int = FRAME_LEN) -> DataFrame:
    """Non-overlapping frames of ``w`` samples per recording; the short tail is dropped.

    ``samples`` has ``subject_id, file_name, sample_no, value`` and may still
    hold repeated copies of a row (they are exact copies).  One shuffle on
    (file, frame) gathers each frame; copies are removed inside the frame, so
    the sample table is never shuffled on its own.  A frame is kept only when
    all ``w`` positions are present.  Output: ``subject_id, recording,
    frame_no, samples, n_null`` with nulls kept as null elements.
    """
    return with_recording(cut_frames(samples, w))


def cut_frames(samples: DataFrame, w: int) -> DataFrame:
    """The frames of ``frame_by_count`` as ``subject_id, file_name, frame_no, samples``."""
    keyed = samples
    if "frame_no" not in samples.columns:
        keyed = samples.withColumn("frame_no", frame_number(F.col("sample_no"), w))
    gathered = keyed.groupBy("subject_id", "file_name", "frame_no").agg(
        F.sort_array(F.collect_list(F.struct("sample_no", "value"))).alias("cells")
    )
    distinct_cells = F.filter(
        "cells",
        lambda c, i: (i == 0) | (c["sample_no"] != F.col("cells")[i - 1]["sample_no"]),
    )
    framed = finished(gathered.select(
        "subject_id",
        "file_name",
        "frame_no",
        distinct_cells.alias("cells"),
    )).where(F.size("cells") == w)
    return framed.select("subject_id", "file_name", "frame_no", F.col("cells.value").alias("samples"))


def join_pieces(pieces: DataFrame, n: int) -> DataFrame:
    """Frames of ``n`` consecutive pieces each, where all of them are there.

    ``pieces`` are frames as ``cut_frames`` returns them, and so is the result: the
    frames that cutting the samples at ``n`` times the length would give.
    """
    if n == 1:
        return pieces
    joined = (
        pieces.withColumn("piece", F.col("frame_no"))
        .withColumn("frame_no", frame_number(F.col("piece"), n))
        .repartition("file_name", "frame_no")
        .groupBy("subject_id", "file_name", "frame_no")
        .agg(F.count("piece").alias("n"), F.sort_array(F.collect_list(F.struct("piece", "samples"))).alias("pieces"))
    )
    return joined.where(F.col("n") == n).select(
        "subject_id", "file_name", "frame_no", F.flatten("pieces.samples").alias("samples"))


def with_recording(frames: DataFrame) -> DataFrame:
    """Frames with their recording's name and their number of null samples."""
    return frames.select(
        "subject_id",
        recording_of(F.col("file_name")).alias("recording"),
        "frame_no",
        "samples",
        F.size(F.filter("samples", lambda v: v.isNull())).alias("n_null"),
    )


def frame_number(sample_no, w: int = FRAME_LEN):
    """The frame a 0-based sample position falls in."""
    return F.floor(sample_no / F.lit(w)).cast("bigint")


def fit_frame_length(samples, length: int = FRAME_LEN):
    """Force an array column to ``length`` elements.

    A short array is zero-padded; in a long one, sample ``i`` overwrites slot
    ``i % length``, so slot ``j`` holds the last sample whose position is
    ``j`` modulo ``length``.
    """
    col = F.col(samples) if isinstance(samples, str) else samples
    n = F.size(col)
    return F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)),
        lambda j: F.when(
            j < n,
            col[j + F.lit(length) * F.floor((n - 1 - j) / F.lit(length)).cast("int")],
        ).otherwise(F.lit(0.0)),
    )
