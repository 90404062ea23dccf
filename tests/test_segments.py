"""Caller-defined segments against the plain walk-through of the frame pipeline."""

import os

import pytest

from pulseframe.plans import recordings as R
from pulseframe.plans.segments import analyze_segments
from test_frame_pipeline import walk_through


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_status_and_rate(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    samples = {}
    for r in R.read_ecg_csv(spark, data_dir).collect():
        samples[(r.file_name, r.sample_no)] = r.value
    segments = spark.read.parquet(os.path.join(data_dir, "segments.parquet")).collect()
    got = {r.segment_id: r for r in analyze_segments(spark, data_dir).collect()}
    assert set(got) == {s.segment_id for s in segments}
    for s in segments:
        positions = range(s.start_sample, s.end_sample)
        present = [(s.file_name, p) in samples for p in positions]
        row = got[s.segment_id]
        assert row.n_samples == sum(present)
        if s.end_sample <= s.start_sample or not all(present):
            assert row.status == "bad_range"
            continue
        want = walk_through([samples[(s.file_name, p)] for p in positions])
        assert row.status == want["status"], s.segment_id
        if want["status"] == "ok":
            assert row.hr == pytest.approx(want["hr"], rel=1e-12)
            assert row.stress is not None and row.risk is not None
        else:
            assert row.hr is None and row.stress is None
