"""Batch analysis of uploaded ECG and ABP recordings.

The plan: scan the line tables (only the needed columns), parse, gather
frames with one shuffle on (file, frame), run the per-frame analysis as
projections, drop the sample arrays, pair ABP frames by (recording, frame),
then one exchange on the subject carries small rows to the history windows.

Functions named after a job take ``(spark, data_dir)`` and read the input
tables from ``data_dir``; the others take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ABP_REPEAT, FRAME_LEN, RISK_FLAGS
from ..functions import signal as S
from ..operators.features import analyze_frames, conditioned, detect_beats, finished
from ..functions.parsing import parse_decimal, recording_of, second_field
from ..operators.framing import cut_frames, frame_number, with_recording
from ..operators.variability import add_variability_chunked
from ..sources.abp_csv import pressure_frames
from ..sources.ecg_csv import HEADER_LINES, LINE_COLUMNS
from ..tables import persist, read_table

RESULT_COLUMNS = (
    "subject_id", "recording", "frame_no", "status", "hr", "hrv_samples", "hrv_ms",
    "stress", "risk", "systolic", "diastolic",
)


def ecg_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_lines", *LINE_COLUMNS)


def abp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abp_lines", *LINE_COLUMNS)


def ecg_frames(lines: DataFrame, w: int = FRAME_LEN) -> DataFrame:
    """Complete frames of every ECG upload (``frame_by_count`` over the parsed lines).

    Lines are exchanged on (file, frame) straight after the scan and parsed
    after the exchange: the parse then runs at full shuffle parallelism even
    when an input file is one large split, and the frame aggregation reuses
    the same partitioning, so there is still only one shuffle.
    """
    return with_recording(file_frames(lines, w))


def file_frames(lines: DataFrame, w: int) -> DataFrame:
    """The frames of ``ecg_frames`` under their file's name, as ``cut_frames`` returns them."""
    numbered = lines.where(F.col("line_no") > HEADER_LINES).withColumn(
        "frame_no", frame_number(F.col("line_no") - (HEADER_LINES + 1), w)
    )
    spread = numbered.repartition("file_name", "frame_no")
    parsed = spread.select(
        "subject_id", "file_name", "frame_no",
        (F.col("line_no") - (HEADER_LINES + 1)).cast("bigint").alias("sample_no"),
        parse_decimal(second_field(F.col("line"))).alias("value"),
    )
    return cut_frames(parsed, w)


def frame_keys(lines: DataFrame, w: int = FRAME_LEN) -> DataFrame:
    """Which complete frames every ECG upload has, told from line numbers alone.

    A frame's lines are marked in a bitmap before the shuffle, so repeated
    rows count once and one small row per frame is moved.  A bitmap tells
    32,768 consecutive lines apart, the most that ``w`` can be.
    """
    marks = F.bitmap_construct_agg(F.bitmap_bit_position(F.col("line_no")))
    return (
        lines.where(F.col("line_no") > HEADER_LINES)
        .groupBy("subject_id", "file_name",
                 frame_number(F.col("line_no") - (HEADER_LINES + 1), w).alias("frame_no"))
        .agg(F.bitmap_count(marks).alias("n_lines"))
        .where(F.col("n_lines") == w)
        .select("subject_id", recording_of(F.col("file_name")).alias("recording"), "frame_no")
    )


def frame_analysis(lines: DataFrame, w: int = FRAME_LEN) -> DataFrame:
    """Every complete ECG frame with its features, status, flags and risk, without its signals."""
    return analyzed(ecg_frames(lines, w))


def analyzed(frames: DataFrame) -> DataFrame:
    """The analysis of frames as ``ecg_frames`` returns them, without their signals."""
    return analyze_frames(frames, malformed=F.col("n_null") > 0,
                          drop=("samples", "z", "extrema"))


def subject_order() -> list[str]:
    """A subject's frames are ordered by recording name, then frame number."""
    return ["recording", "frame_no"]


def analyze(ecg: DataFrame, abp: DataFrame, w: int = FRAME_LEN) -> DataFrame:
    """One result row per complete ECG frame of ``w`` samples (the ``analyze_recordings`` table).

    Pressure frames cover the same time, so ``w`` must be a multiple of ``ABP_REPEAT``.

    Also keeps the per-frame feature and flag columns that reports reuse;
    ``results`` selects the published columns.
    """
    return with_pressure_and_history(frame_analysis(ecg, w), abp, w)


def with_pressure_and_history(frames: DataFrame, abp: DataFrame, w: int) -> DataFrame:
    """Analysed frames of ``w`` samples with their pressure and their subject's history."""
    pressure = pressure_frames(abp, w // ABP_REPEAT).select("recording", "frame_no", "systolic", "diastolic",
                                          F.lit(True).alias("has_abp"))
    paired = frames.join(pressure, ["recording", "frame_no"], "left").withColumn(
        "has_abp", F.coalesce("has_abp", F.lit(False))
    )
    ok = F.col("status") == "ok"
    scored = subject_history(paired, ok)
    return scored.withColumn("hr", F.when(ok, F.col("hr")))


def subject_history(frames: DataFrame, ok) -> DataFrame:
    """RR history, HRV and stress per subject, in chunks of one recording each."""
    return add_variability_chunked(frames, ["subject_id"], ["recording"], ["frame_no"], ok)


def results(analysis: DataFrame) -> DataFrame:
    return analysis.select(*RESULT_COLUMNS)


def analysis_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyze(ecg_lines(spark, data_dir), abp_lines(spark, data_dir))


# Jobs -------------------------------------------------------------------------


def recording_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One result row per 5-second frame of the uploads (not stored)."""
    return results(analysis_of(spark, data_dir))


def analyze_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded ECG and ABP files to one result row per 5-second frame, stored as a results table."""
    return persist(recording_results(spark, data_dir), "recording-results")


def frames_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ecg_frames(ecg_lines(spark, data_dir)).select(
        "subject_id", "recording", "frame_no", "samples", "n_null"
    )


def frame_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 2,500-sample frames of every ECG upload, stored as a frames table."""
    return persist(frames_of(spark, data_dir), "frames")


def _clean_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame analysis of the frames whose samples are all present."""
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return analyze_frames(frames, malformed=F.lit(False))


def _clean_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beats of the frames whose samples are all present; no landmarks, baseline or risk."""
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return finished(detect_beats(conditioned(frames)).drop("samples"))


def normalize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return frames.select("recording", "frame_no", S.normalized("samples").alias("normalized"))


def bandpass_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions.bandpass import bandpass

    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return frames.select("recording", "frame_no", bandpass(F.col("samples")).alias("filtered"))


def condition_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return conditioned(frames).select("subject_id", "recording", "frame_no", "z")


def signal_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return conditioned(frames).select("recording", "frame_no", S.slope("z").alias("slope"))


def local_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_beats(spark, data_dir).select(
        "recording", "frame_no", "extrema", F.size("extrema").alias("n_extrema")
    )


def r_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_beats(spark, data_dir).select(
        "subject_id", "recording", "frame_no", "r_peaks", F.size("r_peaks").alias("n_peaks")
    )


def middle_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_beats(spark, data_dir).select(
        "recording", "frame_no", "r_x", "prev_r", "next_r"
    )


def frame_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = ecg_frames(ecg_lines(spark, data_dir)).where(F.col("n_null") == 0)
    return conditioned(frames).select("recording", "frame_no", S.baseline("z").alias("baseline"))


def q_point(spark: SparkSession, data_dir: str) -> DataFrame:
    beats = _clean_beats(spark, data_dir).withColumn("q_x", S.q_point("extrema", "r_x"))
    return beats.select("recording", "frame_no", "q_x", S.amplitude("z", "q_x").alias("q_y"))


def s_point(spark: SparkSession, data_dir: str) -> DataFrame:
    beats = _clean_beats(spark, data_dir).withColumn("s_x", S.s_point("extrema", "r_x"))
    return beats.select("recording", "frame_no", "s_x", S.amplitude("z", "s_x").alias("s_y"))


def t_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_analysis(spark, data_dir).select(
        "recording", "frame_no", F.col("t_x_any").alias("t_x"),
        F.expr("get(z, t_x_any)").alias("t_y"),
    )


def p_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_analysis(spark, data_dir).select(
        "recording", "frame_no", F.col("p_x_any").alias("p_x"),
        F.expr("get(z, p_x_any)").alias("p_y"),
    )


def pqrst_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_analysis(spark, data_dir).select(
        "recording", "frame_no", "p_x", "q_x", "r_x", "s_x", "t_x"
    )


def rr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_beats(spark, data_dir).select("recording", "frame_no", "rr")


def heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_beats(spark, data_dir).select("subject_id", "recording", "frame_no", "hr")


def wave_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_analysis(spark, data_dir).select("recording", "frame_no", "qrs_ms", "qt_ms")


def ecg_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve features of every clean frame, stored as a features table."""
    return persist(_clean_analysis(spark, data_dir).select(
        "subject_id", "recording", "frame_no", "r_peaks", "hr", "baseline",
        "p_x", "q_x", "r_x", "s_x", "t_x", "p_y", "q_y", "r_y", "s_y", "t_y",
    ), "features")


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_analysis(ecg_lines(spark, data_dir)).select(
        "subject_id", "recording", "frame_no", "status", "n_peaks"
    )


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        frame_analysis(ecg_lines(spark, data_dir))
        .where(F.col("status") == "ok")
        .select("recording", "frame_no", *RISK_FLAGS)
    )


def heart_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_analysis(ecg_lines(spark, data_dir)).select(
        "subject_id", "recording", "frame_no", "risk"
    )


def _ok_history(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = frame_analysis(ecg_lines(spark, data_dir)).where(F.col("status") == "ok")
    frames = frames.select("subject_id", "recording", "frame_no", "rr")
    return subject_history(frames, F.lit(True))


def rr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ok_history(spark, data_dir).select("subject_id", "recording", "frame_no", "history")


def hrv_rmssd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ok_history(spark, data_dir).select(
        "subject_id", "recording", "frame_no", "hrv_samples", "hrv_ms"
    )


def stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ok_history(spark, data_dir).select(
        "subject_id", "recording", "frame_no", "counter", "stress"
    )


def blood_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return pressure_frames(abp_lines(spark, data_dir)).select(
        "subject_id", "recording", "frame_no", "systolic", "diastolic", "n_null"
    )


def align_ecg_abp(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = frame_keys(ecg_lines(spark, data_dir))
    pressure = pressure_frames(abp_lines(spark, data_dir)).select(
        "recording", "frame_no", "systolic", "diastolic", F.lit(True).alias("has_abp")
    )
    return frames.join(pressure, ["recording", "frame_no"], "left").select(
        "subject_id", "recording", "frame_no", "systolic", "diastolic",
        F.coalesce("has_abp", F.lit(False)).alias("has_abp"),
    )


def read_ecg_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECG uploads as one row per distinct sample position, bad readings as null."""
    from ..sources.ecg_csv import read_ecg_csv as parse

    return parse(ecg_lines(spark, data_dir)).select("subject_id", "file_name", "sample_no", "value")


def read_abp_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABP uploads as one row per pressure sample of line 2."""
    from ..sources.abp_csv import read_abp_csv as parse

    return parse(abp_lines(spark, data_dir))


def upsample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABP samples repeated four times, giving the ECG's 500 samples per second."""
    from ..sources.abp_csv import read_abp_csv as parse
    from ..sources.abp_csv import upsample_hold as hold

    return hold(parse(abp_lines(spark, data_dir)), ABP_REPEAT)
