"""ABP uploads: CSV files with one whole signal per line.

Line 1 is a photoplethysmogram, line 2 the arterial pressure in mmHg at 125
samples per second, an optional line 3 another signal.  Only line 2 is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ABP_FRAME_LEN
from ..functions.parsing import DECIMAL_PATTERN, recording_of

PRESSURE_LINE = 2


def pressure_lines(lines: DataFrame) -> DataFrame:
    """Line 2 of every ABP file as ``subject_id, recording, values``.

    ``values`` is the parsed signal, nulls at unreadable positions.  Empty
    fields at the very end of the line (a trailing comma) are dropped.
    Repeated copies of a line stay; callers remove them after reducing the
    line to small rows.
    """
    body = F.regexp_replace(F.col("line"), ",+$", "")
    fields = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ","))
    values = F.transform(
        fields,
        lambda s: F.when(
            F.regexp_replace(s, r"^\s+|\s+$", "").rlike(DECIMAL_PATTERN),
            F.regexp_replace(s, r"^\s+|\s+$", "").try_cast("double"),
        ),
    )
    finite = F.transform(values, lambda v: F.when(F.abs(v) < F.lit(float("inf")), v))
    return lines.where(F.col("line_no") == PRESSURE_LINE).select(
        "subject_id",
        recording_of(F.col("file_name")).alias("recording"),
        finite.alias("values"),
    )


def read_abp_csv(lines: DataFrame) -> DataFrame:
    """One row per pressure sample: ``subject_id, recording, sample_no, value``."""
    exploded = pressure_lines(lines).select(
        "subject_id", "recording", F.posexplode("values").alias("sample_no", "value")
    )
    return exploded.select(
        "subject_id", "recording", F.col("sample_no").cast("bigint"), "value"
    ).dropDuplicates(["recording", "sample_no"])


def upsample_hold(samples: DataFrame, factor: int = 4) -> DataFrame:
    """Repeat each sample ``factor`` times (zero-order hold).

    Sample ``k`` becomes samples ``factor*k .. factor*k + factor - 1``.
    """
    held = samples.select(
        "subject_id",
        "recording",
        "sample_no",
        "value",
        F.explode(F.sequence(F.lit(0), F.lit(factor - 1))).alias("j"),
    )
    return held.select(
        "subject_id",
        "recording",
        (F.col("sample_no") * factor + F.col("j")).alias("sample_no"),
        "value",
    )


def pressure_frames(lines: DataFrame, frame_len: int = ABP_FRAME_LEN) -> DataFrame:
    """Systolic and diastolic pressure of every complete ABP frame.

    Frame ``f`` holds samples ``f*frame_len .. f*frame_len + frame_len - 1``;
    the shorter tail gives no frame.  The line is cut into frames inside its
    own row, so nothing but the small per-frame results is shuffled, and
    repeated uploads are removed on those results.
    """
    per_line = pressure_lines(lines).withColumn(
        "n_frames", F.floor(F.size("values") / F.lit(frame_len)).cast("int")
    )
    numbers = F.when(F.col("n_frames") > 0, F.sequence(F.lit(0), F.col("n_frames") - 1))

    def pressures(frame_no: Column) -> Column:
        chunk = F.slice("values", frame_no * frame_len + 1, frame_len)
        return F.struct(
            frame_no.cast("bigint").alias("frame_no"),
            F.array_max(chunk).alias("systolic"),
            F.array_min(chunk).alias("diastolic"),
            F.size(F.filter(chunk, lambda v: v.isNull())).alias("n_null"),
        )

    # Reduced before they become rows: the signal is not copied to each frame.
    out = per_line.select("subject_id", "recording", F.inline(F.transform(numbers, pressures)))
    return out.dropDuplicates(["recording", "frame_no"])
