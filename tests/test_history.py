"""Risk score values and the per-subject history windows against a step-by-step loop."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pulseframe.config import RISK_FLAGS
from pulseframe.functions.risk import heart_risk
from pulseframe.operators.variability import add_variability
from pulseframe.streaming.state import rmssd

WORKED_RISKS = [
    ((), 0.0),
    (("high_hr",), 0.011457),
    (("long_qt",), 0.021990),
    (("qrs_over_100",), 0.039537),
    (("qrs_over_100", "qrs_over_120"), 0.084335),
    (("st_elevation",), 0.104482),
    (("inverted_t",), 0.179390),
    (RISK_FLAGS, 1.0),
]


def test_heart_risk_worked_values(spark):
    rows = [tuple(f in flags for f in RISK_FLAGS) for flags, _ in WORKED_RISKS]
    df = spark.createDataFrame(rows, ", ".join(f"{f} boolean" for f in RISK_FLAGS))
    got = [r["risk"] for r in df.select(heart_risk({f: F.col(f) for f in RISK_FLAGS}).alias("risk")).collect()]
    for (flags, want), value in zip(WORKED_RISKS, got):
        assert value == pytest.approx(want, abs=1e-6), flags


def test_heart_risk_bounds_and_monotone(spark):
    combos = list(itertools.product([False, True], repeat=6))
    df = spark.createDataFrame(combos, ", ".join(f"{f} boolean" for f in RISK_FLAGS))
    scored = {tuple(r[f] for f in RISK_FLAGS): r["risk"] for r in
              df.withColumn("risk", heart_risk({f: F.col(f) for f in RISK_FLAGS})).collect()}
    for combo, value in scored.items():
        assert -1e-12 <= value <= 1 + 1e-12
        for i, flag in enumerate(combo):
            if not flag:
                raised = combo[:i] + (True,) + combo[i + 1:]
                assert scored[raised] > value


def step_by_step(frames):
    """Expected history, HRV and counter by walking each subject's frames in order."""
    out = {}
    by_subject = {}
    for f in sorted(frames, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        by_subject.setdefault(f[0], []).append(f)
    for subject, rows in by_subject.items():
        history, prev, counter = [], 0.0, 0
        for _, order, ok, rr in rows:
            if not ok:
                out[(subject, order)] = (None, None, None)
                continue
            history = (history + rr)[-50:]
            hrv = rmssd(history)
            counter = max(1, counter + (1 if hrv < 0.95 * prev else -1))
            prev = hrv
            out[(subject, order)] = (history, hrv, counter)
    return out


def test_windows_equal_step_by_step(spark):
    rng = random.Random(7)
    frames = []
    for subject in range(4):
        for order in range(rng.randint(1, 70)):
            ok = rng.random() > 0.2
            rr = [rng.randint(200, 900) for _ in range(rng.randint(2, 9))]
            frames.append((subject, order, ok, rr))
    # RR values 1 to 53 over consecutive frames keep only the last 50.
    frames += [(9, i, True, [2 * i + 1, 2 * i + 2]) for i in range(26)]
    frames += [(9, 26, True, [53, 53])]
    df = spark.createDataFrame(frames, "subject int, ord int, ok boolean, rr array<int>")
    got = add_variability(df, ["subject"], ["ord"], F.col("ok")).collect()
    want = step_by_step(frames)
    for r in got:
        history, hrv, counter = want[(r.subject, r.ord)]
        assert r.history == history
        assert r.counter == counter
        if hrv is None:
            assert r.hrv_samples is None and r.stress is None
        else:
            assert r.hrv_samples == pytest.approx(hrv, rel=1e-12)
            assert r.stress == min(counter, 10) / 10
    last25 = [r.history for r in got if r.subject == 9 and r.ord == 25][0]
    assert last25 == list(range(3, 53))


def test_hrv_worked_value(spark):
    df = spark.createDataFrame([(1, 0, True, [500, 520, 480, 500])],
                               "subject int, ord int, ok boolean, rr array<int>")
    row = add_variability(df, ["subject"], ["ord"], F.col("ok")).first()
    assert row.hrv_samples == pytest.approx(28.284271, abs=1e-6)
    assert row.hrv_ms == pytest.approx(2 * 28.284271, abs=1e-5)
    assert row.stress == 0.1


def test_chunked_windows_equal_step_by_step(spark):
    from pulseframe.operators.variability import add_variability_chunked

    rng = random.Random(11)
    frames = []
    for subject in [None, 1, 2, 3, 4]:
        order = 0
        for chunk in range(rng.randint(1, 12)):
            for _ in range(rng.randint(1, 9)):
                ok = rng.random() > 0.25
                rr = [rng.randint(200, 900) for _ in range(rng.randint(2, 6))]
                frames.append((subject, order, chunk, ok, rr))
                order += 1
    df = spark.createDataFrame(frames, "subject int, ord int, chunk int, ok boolean, rr array<int>")
    # A null subject key is one subject of its own.
    got = add_variability_chunked(df, ["subject"], ["chunk"], ["ord"], F.col("ok")).collect()
    want = step_by_step([(s, o, ok, rr) for s, o, _, ok, rr in frames])
    assert len(got) == len(frames)
    for r in got:
        history, hrv, counter = want[(r.subject, r.ord)]
        assert r.history == history
        assert r.counter == counter, (r.subject, r.ord)
        if hrv is None:
            assert r.hrv_samples is None
        else:
            assert r.hrv_samples == pytest.approx(hrv, rel=1e-12)


def test_runs_match_a_plain_scan(spark):
    from pulseframe.operators.episodes import label_runs

    rng = random.Random(3)
    rows = []
    for key in [None, 1, 2]:
        order = 0
        for chunk in range(rng.randint(1, 6)):
            for _ in range(rng.randint(1, 12)):
                rows.append((key, chunk, order, rng.random() > 0.4))
                order += 1
    df = spark.createDataFrame(rows, "k int, c int, o int, hit boolean")
    got = label_runs(df, ["k"], ["c", "o"], F.col("hit")).collect()
    groups = {}
    for r in got:
        groups.setdefault((r.k, r.run_id), []).append(r.o)
    want = []
    for key in [None, 1, 2]:
        current = []
        for _, _, o, hit in sorted((r for r in rows if r[0] == key), key=lambda r: r[2]):
            if hit:
                current.append(o)
            elif current:
                want.append(current)
                current = []
        if current:
            want.append(current)
    assert sorted(sorted(v) for v in groups.values()) == sorted(want)


def test_hr_departures_match_a_plain_scan(spark):
    import statistics

    from pulseframe.plans.reports import hr_departures

    rng = random.Random(5)
    rows = []
    for subject in range(3):
        for rec in range(rng.randint(1, 8)):
            for frame in range(rng.randint(1, 30)):
                hr = rng.gauss(70, 5) if rng.random() > 0.05 else rng.gauss(150, 5)
                rows.append((subject, f"{subject}/r{rec:02d}", frame, hr))
    df = spark.createDataFrame(rows, "subject_id long, recording string, frame_no long, hr double")
    got = {(r.recording, r.frame_no): r for r in hr_departures(df, 60, 20, 3.0).collect()}
    want = {}
    for subject in range(3):
        seq = sorted((r for r in rows if r[0] == subject), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            ref = [x[3] for x in seq[max(0, i - 60):i]]
            if len(ref) < 20:
                continue
            mean, sd = statistics.fmean(ref), statistics.stdev(ref)
            if sd > 0 and abs(r[3] - mean) > 3 * sd:
                want[(r[1], r[2])] = (mean, sd)
    assert set(got) == set(want)
    for k, (mean, sd) in want.items():
        assert got[k].ref_mean == pytest.approx(mean, rel=1e-9)
        assert got[k].ref_sd == pytest.approx(sd, rel=1e-9)


def test_sessions_match_a_plain_scan(spark):
    import datetime

    from pulseframe.plans.message_reports import sessions

    rng = random.Random(9)
    rows = []
    start = datetime.datetime(2026, 3, 2, 10, 0, 0)
    for key in [None, "a", "b"]:
        t = start
        for i in range(rng.randint(5, 80)):
            t = t + datetime.timedelta(seconds=rng.choice([5, 5, 30, 60, 61, 900, 4000]))
            rows.append((key, 0, i, t, "ok" if rng.random() > 0.3 else "no_peaks", 60.0 + i))
    df = spark.createDataFrame(
        rows, "subject_key string, partition int, offset long, timestamp timestamp, status string, hr double")
    got = sorted((r.subject_key or "", r.first_ts, r.last_ts, r.messages, r.ok_frames)
                 for r in sessions(df, 60).collect())
    want = []
    for key in [None, "a", "b"]:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[3])
        current = []
        for r in seq:
            if current and (r[3] - current[-1][3]).total_seconds() > 60:
                want.append(current)
                current = []
            current.append(r)
        want.append(current)
    want = sorted((s[0][0] or "", s[0][3], s[-1][3], len(s), sum(x[4] == "ok" for x in s))
                  for s in want)
    assert got == want
