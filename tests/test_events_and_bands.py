"""Defined events and frequency bands against plain versions, on rows made up for these tests."""

import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from pulseframe.operators.events import Event, check_events, find_events
from pulseframe.plans.frequency_bands import frequency_bands
from pulseframe.streaming import jobs

START = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("events", [
    [Event("a", [("pulse", ">", 1)])], [Event("a", [("hr", "=", 1)])], [Event("a", [])],
    [Event("a", [("hr", ">", 1)], 0)], [Event("a", [("hr", ">", 1)]), Event("a", [("hr", "<", 1)])]])
def test_bad_definitions_fail_before_any_read(spark, events):
    with pytest.raises(ValueError):
        check_events(events)
    with pytest.raises(ValueError):
        jobs.defined_events(spark, "/there/is/no/such/folder", events=events)


def test_events_equal_a_plain_scan(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "a", None]), o % 2, o // 10, o, START + timedelta(seconds=5 * o),
             rng.choice([50.0, 80.0, 90.0]), rng.choice([None, 60.0, 150.0]), 0.1, rng.choice([0.1, 0.2, 0.5]), None, 80.0)
            for o in range(200)]
    frames = spark.createDataFrame(
        rows, "subject_key string, partition int, block long, offset long, timestamp timestamp, hr double, "
              "hrv_ms double, stress double, risk double, systolic double, diastolic double")
    events = [Event("fast", [("hr", ">", 80)], 2), Event("both", [("hr", "<=", 80), ("risk", ">=", 0.2)]),
              Event("uneven", [("hrv_ms", ">=", 150)], 2), Event("never", [("systolic", "<", 500)])]
    holds = {"fast": lambda r: r[5] > 80, "both": lambda r: r[5] <= 80 and r[8] >= 0.2,
             "uneven": lambda r: r[6] is not None and r[6] >= 150, "never": lambda r: False}
    want = set()
    for event in events:
        for sender in ("a", None):
            run = []
            for row in [*sorted((r for r in rows if r[0] == sender), key=lambda r: (r[1], r[3])), None]:
                if row and holds[event.name](row):
                    run.append(row)
                    continue
                if len(run) >= event.min_frames:
                    want.add((event.name, sender, run[0][3], run[-1][3], len(run)))
                run = []
    found = find_events(frames, events, ["partition", "block"], ["offset"])
    assert {(r.event, r.subject_key, r.first.offset, r["last"].offset, r.frames) for r in found.collect()} == want
    alone = find_events(frames, events[:1], ["partition", "block"], ["offset"])
    assert alone.count() == sum(w[0] == "fast" for w in want)
    assert find_events(frames, [], ["partition", "block"], ["offset"]).count() == 0


def plain_power(t, x, f):
    y = x - x.mean()
    waves = np.column_stack([np.cos(2 * np.pi * f * t), np.sin(2 * np.pi * f * t)])
    best = np.linalg.lstsq(waves, y, rcond=1e-5)[0]  # rounding is no wave
    return (y ** 2).mean() - ((y - waves @ best) ** 2).mean()


def test_band_power_equals_least_squares(spark):
    rng, rows = random.Random(10), []
    for sender, n_frames in (("a", 30), ("few", 3), (None, 10), ("equal", 12)):
        for i in range(n_frames):
            peaks = [rng.randint(0, 50)]
            while peaks[-1] < 2000:
                gap = 400 if sender == "equal" else 350 + round(60 * math.sin(0.6 * (5 * i + peaks[-1] / 500))) + rng.randint(0, 20)
                peaks.append(peaks[-1] + gap)
            rows.append((sender, START + timedelta(seconds=5 * i, milliseconds=137), peaks, np.diff(peaks).tolist()))
    found = frequency_bands(spark.createDataFrame(
        rows, "subject_key string, timestamp timestamp, r_peaks array<int>, rr array<int>")).collect()
    assert len(found) == 4
    for row in found:
        mine = [r for r in rows if r[0] == row.subject_key]
        t = np.array([(r[1] - START).total_seconds() + p / 500 for r in mine for p in r[2][1:]])
        x = np.array([2.0 * v for r in mine for v in r[3]])
        assert row.rr_count == len(x)
        if len(x) < 20:
            assert row.lf_power is None and row.hf_power is None and row.lf_hf is None
        elif row.subject_key == "equal":
            assert (row.lf_power, row.hf_power, row.lf_hf) == (0, 0, None)
        else:
            low = sum(plain_power(t, x, k / 200) for k in range(8, 30))
            high = sum(plain_power(t, x, k / 200) for k in range(30, 81))
            assert row.lf_power == pytest.approx(low, rel=1e-7) and row.hf_power == pytest.approx(high, rel=1e-7)
            assert row.lf_hf == pytest.approx(low / high, rel=1e-7)


def test_beats_in_step_with_a_wave(spark):
    """Sine and cosine are the same wave at beats exactly half a period apart."""
    rows = [("a", START + timedelta(seconds=5 * i), [0, 1250], [400 + 10 * (i % 3)]) for i in range(30)]
    row = frequency_bands(spark.createDataFrame(
        rows, "subject_key string, timestamp timestamp, r_peaks array<int>, rr array<int>")).first()
    t, x = np.array([5 * i + 2.5 for i in range(30)]), np.array([2.0 * r[3][0] for r in rows])
    assert row.lf_power == pytest.approx(sum(plain_power(t, x, k / 200) for k in range(8, 30)), rel=1e-6)
    assert row.hf_power == pytest.approx(sum(plain_power(t, x, k / 200) for k in range(30, 81)), rel=1e-6)
