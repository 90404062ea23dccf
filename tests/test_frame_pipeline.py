"""The per-frame analysis on real frames against a plain Python walk-through."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseframe.functions.bandpass import condition_matrix
from pulseframe.plans import recordings as R


def walk_through(samples):
    """Status, peaks, landmarks, HR and baseline of one frame, written out step by step."""
    if any(v is None for v in samples):
        return {"status": "malformed"}
    z = condition_matrix(np.array([samples], dtype=float))[0].tolist()
    n = len(z)
    ext = []
    for i in range(1, n - 1):
        a, b = z[i] - z[i - 1], z[i + 1] - z[i]
        if a != 0 and b != 0 and (a > 0) != (b > 0):
            ext.append(i)
    r = [i for i in ext if z[i] > 0.8]
    k = len(r)
    hr = 30000.0 * (k - 1) / (r[-1] - r[0]) if k >= 2 else None
    s = sorted(z)
    base = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
    out = {"r_peaks": r, "hr": hr, "baseline": base, "z": z}
    if k == 0:
        out["status"] = "no_peaks"
        return out
    if k < 3:
        out["status"] = "too_few_peaks"
        return out
    m = k // 2
    rx, prev_r, next_r = r[m], r[m - 1], r[m + 1]
    qx = max(i for i in ext if i < rx)
    sx = min(i for i in ext if i > rx)
    mid = (rx + next_r) // 2
    cands = [i for i in ext if sx < i < mid]
    tx = sx
    if cands:
        tx = cands[0]
        for i in cands[1:]:
            if abs(z[i] - base) > abs(z[tx] - base):
                tx = i
    lo = (prev_r + rx) // 2
    pc = [i for i in ext if lo < i < qx] + [qx]
    px = pc[0]
    for i in pc[1:]:
        if z[i] > z[px]:
            px = i
    out.update(p_x=px, q_x=qx, r_x=rx, s_x=sx, t_x=tx)
    out["status"] = "hr_out_of_range" if hr < 40 or hr > 200 else "ok"
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frames_match_walk_through(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    frames = R.ecg_frames(R.ecg_lines(spark, data_dir))
    got = R.frame_analysis(R.ecg_lines(spark, data_dir)).select(
        "recording", "frame_no", "status", "r_peaks", "hr", "baseline",
        "p_x", "q_x", "r_x", "s_x", "t_x", "p_y", "t_y",
    ).collect()
    samples = {(r.recording, r.frame_no): r.samples for r in frames.collect()}
    assert len(got) == len(samples)
    for row in got:
        want = walk_through(samples[(row.recording, row.frame_no)])
        assert row.status == want["status"], (row.recording, row.frame_no)
        if want["status"] == "malformed":
            continue
        assert row.r_peaks == want["r_peaks"]
        assert row.baseline == want["baseline"]
        if want["hr"] is None:
            assert row.hr is None
        else:
            assert row.hr == pytest.approx(want["hr"], rel=1e-12)
        if "r_x" in want:
            for name in ("p_x", "q_x", "r_x", "s_x", "t_x"):
                assert row[name] == want[name], name
            assert row.p_y == want["z"][want["p_x"]]
            assert row.t_y == want["z"][want["t_x"]]
        else:
            assert row.p_x is None and row.t_x is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_beat_events_match_walk_through(spark, data_root, folder):
    from pulseframe.plans.reports import beat_events

    data_dir = os.path.join(data_root, folder)
    frames = R.ecg_frames(R.ecg_lines(spark, data_dir)).collect()
    peaks = {}
    for f in frames:
        ref = walk_through(f.samples)
        peaks[(f.recording, f.frame_no)] = None if ref["status"] == "malformed" else ref["r_peaks"]
    want = {}
    for (rec, no), r in peaks.items():
        if r is None:
            continue
        for i, pos in enumerate(r):
            sample_no = no * 2500 + pos
            gap = None
            if i > 0:
                gap = 2.0 * (pos - r[i - 1])
            else:
                before = peaks.get((rec, no - 1))
                if before:
                    gap = 2.0 * (sample_no - ((no - 1) * 2500 + before[-1]))
            want[(rec, sample_no)] = gap
    got = {(r.recording, r.sample_no): r.rr_prev_ms for r in beat_events(spark, data_dir).collect()}
    assert got == want


def test_middle_beat_needs_one_peak_only(spark, odd):
    beats = {(r.recording, r.frame_no): r for r in R.middle_beat(spark, odd).collect()}
    frames = R.r_peaks(spark, odd).collect()
    assert len(beats) == len(frames)
    for row in frames:
        peaks, k = row.r_peaks, len(row.r_peaks) // 2
        want = (peaks[k] if peaks else None, peaks[k - 1] if k else None,
                peaks[k + 1] if k + 1 < len(peaks) else None)
        beat = beats[row.recording, row.frame_no]
        assert (beat.r_x, beat.prev_r, beat.next_r) == want
