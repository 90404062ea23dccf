"""Hand-worked cases for the per-frame signal steps."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseframe.functions import bandpass as bandpass_module
from pulseframe.functions import signal as S
from pulseframe.functions.bandpass import bandpass, bandpass_matrix, normalize_matrix
from pulseframe.operators.features import locate_landmarks
from pulseframe.operators.framing import fit_frame_length


def one(spark, expr, **cols):
    schema = ", ".join(f"{k} {v[1]}" for k, v in cols.items())

    def cast(value, kind):
        if kind == "array<double>" and value is not None:
            return [None if x is None else float(x) for x in value]
        return value

    df = spark.createDataFrame([tuple(cast(*v) for v in cols.values())], schema)
    return df.select(expr.alias("out")).first()["out"]


def test_bandpass_examples():
    out = bandpass_matrix(np.array([[0, 0, 0, 0, 1, 0, 0]], dtype=float))[0]
    assert out[:5].tolist() == [0, 0, 0, 0, 1]
    assert out[5] == pytest.approx(3.144678, abs=1e-6)
    assert out[6] == pytest.approx(4.180848, abs=1e-6)
    flat = bandpass_matrix(np.ones((1, 6)))[0]
    assert flat.tolist() == [1, 1, 1, 1, 0, 0]


def test_bandpass_udf_handles_null_and_mixed_lengths(spark):
    df = spark.createDataFrame(
        [([0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0],), ([1.0] * 6,), (None,), ([1.0, None, 2.0],), ([],)],
        "x array<double>",
    )
    rows = [r["y"] for r in df.select(bandpass(F.col("x")).alias("y")).collect()]
    assert rows[1] == [1, 1, 1, 1, 0, 0]
    assert rows[0][5] == pytest.approx(3.144678, abs=1e-6)
    assert rows[2] is None and rows[3] is None and rows[4] is None


def test_large_batches_are_filtered_in_slices(monkeypatch):
    monkeypatch.setattr(bandpass_module, "SLICE_SAMPLES", 20)
    frames = [[float(i * k % 7) for i in range(n)] for k, n in enumerate([8, 8, 8, 6, 30, 5])] + [None, [], [1.0, None]]
    slices = list(bandpass_module._in_slices(iter([pa.array(frames, pa.list_(pa.float64()))]), bandpass_matrix))
    assert [len(s) for s in slices] == [2, 2, 1, 4]
    got = [row for s in slices for row in s.to_pylist()]
    assert got == [bandpass_matrix(np.array([f]))[0].tolist() for f in frames[:6]] + [None] * 3


def test_normalize_matrix_and_expression(spark):
    assert normalize_matrix(np.array([[2.0, 4.0, 6.0]]))[0].tolist() == [0, 0.5, 1]
    assert normalize_matrix(np.array([[-4.0, -3.0, -2.0]]))[0].tolist() == [0, 0.5, 1]
    assert normalize_matrix(np.array([[3.0, 3.0]]))[0].tolist() == [0, 0]
    assert one(spark, S.normalized("x"), x=([-4.0, -3.0, -2.0], "array<double>")) == [0, 0.5, 1]
    assert one(spark, S.normalized("x"), x=([5.0, 5.0], "array<double>")) == [0, 0]


def test_slope_and_extrema(spark):
    assert one(spark, S.slope("z"), z=([1.0, 4.0, 9.0, 16.0], "array<double>")) == [3, 5, 7]
    z = [0.0, .5, 1.0, .9, .2, .4, .5, .6]
    assert one(spark, S.local_extrema("z"), z=(z, "array<double>")) == [2, 4]
    assert one(spark, S.local_extrema("z"), z=([0.0, 1, 1, 0, 0, 0], "array<double>")) == []
    assert one(spark, S.local_extrema("z"), z=([1.0, 0.0], "array<double>")) == []
    peaks = S.r_peaks("z", "e")
    assert one(spark, peaks, z=(z, "array<double>"), e=([2, 4], "array<int>")) == [2]


def test_baseline_is_true_median(spark):
    assert one(spark, S.baseline("z"), z=([4.0, 1, 3, 2], "array<double>")) == 2.5
    assert one(spark, S.baseline("z"), z=([5.0, 1, 4, 2, 3], "array<double>")) == 3


def test_rr_and_heart_rate(spark):
    r = ([100, 600, 1120, 1600, 2100], "array<int>")
    assert one(spark, S.rr_intervals("r"), r=r) == [500, 520, 480, 500]
    assert one(spark, S.heart_rate("r"), r=([100, 600, 1100, 1600, 2100], "array<int>")) == 60
    assert one(spark, S.heart_rate("r"), r=([100], "array<int>")) is None
    assert one(spark, S.rr_intervals("r"), r=([100], "array<int>")) == []


def beat_a(baseline):
    """A conditioned frame with the extrema of the worked example (made-up shape)."""
    points = [(100, .9), (300, .1), (520, .3), (580, .05), (600, .95), (625, 0.0),
              (750, .4), (800, .15), (1100, .9)]
    z = [0.5] * 1200
    for pos, amp in points:
        z[pos] = amp
    return z, [p for p, _ in points], baseline


def test_landmarks_of_beat_a(spark):
    rows = []
    for base in (0.2, 0.35):
        z, ext, b = beat_a(base)
        rows.append((z, ext, [100, 600, 1100], b))
    df = spark.createDataFrame(rows, "z array<double>, extrema array<int>, r_peaks array<int>, b double")
    df = (
        df.withColumn("n_peaks", F.size("r_peaks"))
        .withColumn("r_x", S.middle_index("r_peaks"))
        .withColumn("prev_r", S.middle_index("r_peaks", -1))
        .withColumn("next_r", S.middle_index("r_peaks", 1))
    )
    out = locate_landmarks(df).withColumn(
        "t_fixed", S.t_point("z", "extrema", "r_x", "next_r", "s_x", "b")
    ).collect()
    first = out[0]
    assert (first.p_x, first.q_x, first.r_x, first.s_x, first.t_fixed) == (520, 580, 600, 625, 750)
    assert out[1].t_fixed == 800


def test_fit_frame_length(spark):
    assert one(spark, fit_frame_length("x", 4), x=([1.0, 2.0], "array<double>")) == [1, 2, 0, 0]
    six = [float(v) for v in range(1, 7)]
    assert one(spark, fit_frame_length("x", 4), x=(six, "array<double>")) == [5, 6, 3, 4]
    assert one(spark, fit_frame_length("x", 4), x=([1.0, None], "array<double>")) == [1, None, 0, 0]
