"""Per-frame analysis: conditioning, beat detection, landmarks, features, status and risk.

All steps are row-local projections over a frame table, so batch jobs and
streaming queries share them and none of them shuffles.  The only Python on
executors is the conditioning filter; everything after it is built-in array
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import HR_MAX, HR_MIN, RISK_FLAGS
from ..functions import signal as S
from ..functions.bandpass import condition
from ..functions.risk import heart_risk, risk_flags

LANDMARKS = ("p", "q", "r", "s", "t")

def conditioned(frames: DataFrame, samples: str = "samples", usable: Column | None = None) -> DataFrame:
    """Add ``z``, the normalised, filtered and re-normalised frame.

    ``usable`` marks frames worth filtering (for example, no null sample);
    other frames get a null ``z``.  The filter copes with null input itself,
    so the guard only saves work.
    """
    z = condition(F.col(samples))
    if usable is not None:
        z = F.when(usable, z)
    return frames.withColumn("z", z)


def detect_beats(df: DataFrame) -> DataFrame:
    """From ``z``: extrema, R peaks, the middle beat and its neighbours, and rates."""
    return (
        df.withColumn("extrema", S.local_extrema("z"))
        .withColumn("r_peaks", S.r_peaks("z", "extrema"))
        .withColumn("n_peaks", F.size("r_peaks"))
        .withColumn("r_x", S.middle_index("r_peaks"))
        .withColumn("prev_r", S.middle_index("r_peaks", -1))
        .withColumn("next_r", S.middle_index("r_peaks", 1))
        .withColumn("rr", S.rr_intervals("r_peaks"))
        .withColumn("hr", S.heart_rate("r_peaks"))
    )


def locate_landmarks(df: DataFrame) -> DataFrame:
    """Q, S, baseline, T and P of the middle beat, each valid on its own inputs.

    ``*_x_any`` columns hold each landmark whenever its own inputs exist;
    ``p_x .. t_x`` keep them only for frames with at least three R peaks.
    """
    df = (
        df.withColumn("q_x_any", S.q_point("extrema", "r_x"))
        .withColumn("s_x_any", S.s_point("extrema", "r_x"))
        .withColumn("baseline", S.baseline("z"))
        .withColumn("t_x_any", S.t_point("z", "extrema", "r_x", "next_r", "s_x_any", "baseline"))
        .withColumn("p_x_any", S.p_point("z", "extrema", "r_x", "prev_r", "q_x_any"))
    )
    enough = F.col("n_peaks") >= 3
    for name in LANDMARKS:
        source = "r_x" if name == "r" else f"{name}_x_any"
        df = df.withColumn(f"{name}_x", F.when(enough, F.col(source)))
    for name in LANDMARKS:
        df = df.withColumn(f"{name}_y", S.amplitude("z", f"{name}_x"))
    return df


def frame_status(malformed: Column) -> Column:
    """The first reason a frame cannot be scored, or 'ok'."""
    landmark_missing = F.lit(False)
    for name in LANDMARKS:
        landmark_missing = landmark_missing | F.col(f"{name}_x").isNull()
    return (
        F.when(malformed, "malformed")
        .when(F.col("n_peaks") == 0, "no_peaks")
        .when(F.col("n_peaks") < 3, "too_few_peaks")
        .when((F.col("hr") < HR_MIN) | (F.col("hr") > HR_MAX), "hr_out_of_range")
        .when(landmark_missing, "bad_landmark")
        .otherwise("ok")
    )


def score_risk(df: DataFrame) -> DataFrame:
    """Durations, the six risk flags and the risk score; flags and score only for 'ok'."""
    df = df.withColumn("qrs_ms", S.duration_ms("q_x", "s_x")).withColumn(
        "qt_ms", S.duration_ms("q_x", "t_x")
    )
    flags = risk_flags(
        F.col("hr"), F.col("qrs_ms"), F.col("qt_ms"), F.col("s_y"), F.col("t_y"), F.col("baseline")
    )
    ok = F.col("status") == "ok"
    for name in RISK_FLAGS:
        df = df.withColumn(name, F.when(ok, flags[name]))
    return df.withColumn("risk", F.when(ok, heart_risk({n: F.col(n) for n in RISK_FLAGS})))


def analyze_frames(frames: DataFrame, samples: str = "samples",
                   malformed: Column | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Run every per-frame step; adds the feature, status, flag and risk columns.

    ``drop`` names columns, arrays above all, that later steps do not need.

    ``malformed`` defaults to "some sample is null".  Status of a malformed
    frame is 'malformed' and its peak count is null.
    """
    if malformed is None:
        malformed = F.exists(samples, lambda v: v.isNull())
    df = frames.withColumn("_malformed", malformed)
    df = conditioned(df, samples, usable=~F.col("_malformed"))
    df = locate_landmarks(detect_beats(df))
    df = df.withColumn("status", frame_status(F.col("_malformed")))
    df = df.withColumn("n_peaks", F.when(~F.col("_malformed"), F.col("n_peaks")))
    return finished(score_risk(df).drop("_malformed", *drop))


def finished(df: DataFrame) -> DataFrame:
    """Emit the columns through a one-row generator.

    A filter on a derived column (say ``status = 'ok'``) would otherwise be
    pushed down through the projections, with every definition it depends on
    substituted in; inside the detectors' lambdas that re-evaluates whole
    array expressions per element.  Generated columns are not substituted,
    so later filters test the finished values.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
