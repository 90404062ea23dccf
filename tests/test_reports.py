"""Reports and single steps against plain Python over their input rows."""

import math
import os
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseframe.config import RISK_FLAGS
from pulseframe.functions import risk
from pulseframe.functions import signal as S
from pulseframe.plans import learning, message_reports, message_results, messages, recordings as R, reports
from pulseframe.streaming import jobs


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return R.recording_results(spark, sf001).collect()


@pytest.fixture(scope="module")
def sent(spark, sf001):
    return message_results.message_results(spark, sf001).collect()


def grouped(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or a == pytest.approx(b, rel=1e-9), (key, a, b)


def mean(values):
    return statistics.fmean(values) if values else None


def day_of(recording):
    return datetime.strptime(recording.split("/")[-1].split("_")[0], "%Y%m%d").date()


def test_points_of_frames_with_few_peaks(spark):
    """Extrema at 100, 200, 300, 400 and 500; the only peaks are those listed."""
    z = [0.5] * 600
    for at, value in ((100, 0.3), (200, 0.9), (300, 0.1), (400, 0.95), (500, 0.2)):
        z[at] = value
    rows = [(z, [100, 200, 300, 400, 500], peaks) for peaks in ([], [400], [200, 400])]
    df = spark.createDataFrame(rows, "z array<double>, e array<int>, r array<int>").select(
        "*", S.middle_index("r").alias("r_x"), S.middle_index("r", -1).alias("prev_r"))
    df = df.select("*", S.q_point("e", "r_x").alias("q"), S.s_point("e", "r_x").alias("s"))
    found = df.select("q", "s", S.p_point("z", "e", "r_x", "prev_r", "q").alias("p")).collect()
    # With two peaks the middle one is the second; its midpoint to the first is 300, which does not count.
    assert [tuple(r) for r in found] == [(None, None, None), (300, 500, None), (300, 500, 300)]


def test_risk_flags_are_strict(spark):
    rows = [(80.0, 100.0, 410.0, 0.5, 0.5, 0.5), (80.1, 102.0, 412.0, 0.6, 0.4, 0.5), (80.0, 120.0, 1.0, 0.4, 0.6, 0.5),
            (80.0, 122.0, 1.0, 0.4, 0.6, 0.5)]
    df = spark.createDataFrame(rows, "hr double, qrs double, qt double, s double, t double, base double")
    flags = risk.risk_flags(*[F.col(c) for c in df.columns])
    found = df.select(*[flags[f].alias(f) for f in RISK_FLAGS], risk.heart_risk(flags).alias("risk")).collect()
    names = [{f for f in RISK_FLAGS if r[f]} for r in found]
    assert names == [set(), set(RISK_FLAGS) - {"qrs_over_120"}, {"qrs_over_100"}, {"qrs_over_100", "qrs_over_120"}]
    assert found[0].risk == 0 and 0 < found[2].risk < found[3].risk < found[1].risk < 1


def test_wave_durations(spark, sf001):
    points = {(r.recording, r.frame_no): r for r in R.pqrst_points(spark, sf001).collect()}
    found = R.wave_durations(spark, sf001).collect()
    assert len(found) == len(points) and any(r.qrs_ms for r in found)
    for r in found:
        p = points[r.recording, r.frame_no]
        want = (None, None) if p.q_x is None else (2.0 * (p.s_x - p.q_x), 2.0 * (p.t_x - p.q_x))
        assert (r.qrs_ms, r.qt_ms) == want


def test_write_report(spark, sf001, frames, tmp_path):
    lines = reports.write_report(spark, sf001)
    want = set()
    for r in frames:
        tail = (f"stress={r.stress:.1f} hr=" if r.status == "ok" else f"skipped: {r.status}")
        want.add(f"{r.subject_id} {r.recording} {r.frame_no} {tail}")
    found = [r.line for r in lines.collect()]
    assert len(found) == len(frames) and {line.split(" hr=")[0] + " hr=" * (" hr=" in line) for line in found} == want
    reports.save_report(lines, str(tmp_path / "report"))
    days = {name for name in os.listdir(tmp_path / "report") if name.startswith("day=")}
    assert days == {f"day={day_of(r.recording):%Y%m%d}" for r in frames}
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "report")).collect()) == sorted(found)


def test_daily_summary_and_top_subjects(spark, sf001, frames):
    want, risks = {}, {}
    for key, rows in grouped(frames, lambda r: (r.subject_id, day_of(r.recording))).items():
        ok = [r for r in rows if r.status == "ok"]
        hr = [r.hr for r in ok]
        want[key] = (len(rows), len(ok), min(hr, default=None), max(hr, default=None), mean(hr),
                     mean([r.risk for r in ok]), max((r.stress for r in ok), default=None))
    found = {(r.subject_id, r.day): r[2:] for r in reports.subject_daily_summary(spark, sf001).collect()}
    assert_close(found, want)
    for subject, rows in grouped([r for r in frames if r.status == "ok"], lambda r: r.subject_id).items():
        if len(rows) >= 2:
            risks[subject] = (mean([r.risk for r in rows]), len(rows))
    best = sorted(risks, key=lambda s: (-round(risks[s][0], 12), s))[:3]
    top = reports.top_risk_subjects(spark, sf001, k=3, min_frames=2).collect()
    assert [(r["rank"], r.subject_id, r.ok_frames) for r in top] == [(i + 1, s, risks[s][1]) for i, s in enumerate(best)]


def test_hourly_variability(spark, sf001):
    ecg = message_results.analysed_ecg(messages.messages(spark, sf001)).where("status = 'ok'").collect()
    want = {}
    hour = lambda r: r.timestamp.replace(minute=0, second=0, microsecond=0)
    for key, rows in grouped(ecg, lambda r: (r.subject_key, hour(r))).items():
        values = [2.0 * v for r in rows for v in r.rr]
        steps = [2.0 * (b - a) for r in rows for a, b in zip(r.rr, r.rr[1:])]
        want[key] = (len(values), statistics.stdev(values) if len(values) > 1 else None,
                     math.sqrt(mean([d * d for d in steps])) if steps else None)
    found = {(r.subject_key, r.hour): (r.rr_count, r.sdnn, r.rmssd)
             for r in message_reports.hrv_hourly(spark, sf001).collect()}
    assert_close(found, want)


def test_sliding_windows(spark, sf001, sent):
    windows = defaultdict(list)
    for r in sent:
        if r.status == "ok":
            minute = r.timestamp.replace(second=0, microsecond=0)
            for k in range(5):
                windows[r.subject_key, minute - timedelta(minutes=k)].append(r.hr)
    found = {(r.subject_key, r.window_start): (r.ok_frames, r.mean_hr)
             for r in message_reports.hr_sliding_windows(spark, sf001).collect()}
    assert_close(found, {key: (len(v), mean(v)) for key, v in windows.items()})


def test_stream_risk_equals_batch(spark, sf001, sent):
    found = {(r.partition, r.offset): (r.status, r.risk) for r in jobs.stream_risk(spark, sf001).collect()}
    assert found == {(r.partition, r.offset): (r.status, r.risk) for r in sent}


def test_batch_counts_resume(spark, sf001, tmp_path):
    table = tmp_path / "data" / "vital_messages.parquet"
    msgs = spark.read.parquet(os.path.join(sf001, "vital_messages.parquet"))
    for topic in ("ecg-frames", "bp-frames"):
        msgs.where(F.col("topic") == topic).coalesce(1).write.mode("append").parquet(str(table))
        found = jobs.stream_batch_counts(spark, str(tmp_path / "data"), str(tmp_path / "work")).collect()
    want = [(i, msgs.where(F.col("topic") == t).count(), msgs.where(F.col("topic") == t).select("partition").distinct().count())
            for i, t in enumerate(("ecg-frames", "bp-frames"))]
    assert sorted(map(tuple, found)) == want


@pytest.fixture(scope="module")
def examples(spark):
    """Labelled frames made up for these tests; labels lean on two of the flags."""
    rng, rows = random.Random(11), []
    for i in range(200):
        flags = [rng.random() < 0.4 for _ in RISK_FLAGS]
        label = None if i % 20 == 0 else rng.random() < 0.2 + 0.3 * flags[0] + 0.3 * flags[3]
        rows.append((i, label, label, round(sum(flags) / 6, 3), 60 + 30 * rng.random() + 10 * bool(label), 50.0, rng.random(), *flags))
    return spark.createDataFrame(rows, "frame_no long, high_risk boolean, stressed boolean, risk double, hr double, "
                                       "hrv_ms double, stress double, " + ", ".join(f"{f} boolean" for f in RISK_FLAGS))


def test_naive_bayes_and_auc(spark, examples):
    rows = [r for r in examples.collect() if r.high_risk is not None]
    high, low = [r for r in rows if r.high_risk], [r for r in rows if not r.high_risk]
    share = {f: [(sum(r[f] for r in part) + 1) / (len(part) + 2) for part in (high, low)] for f in RISK_FLAGS}
    weights = learning.fit_naive_bayes(examples)
    found = {r.factor: (r.p_given_high, r.p_given_low, r.prior_high) for r in weights.collect()}
    prior = (len(high) + 1) / (len(rows) + 2)
    assert_close(found, {f: (*share[f], prior) for f in RISK_FLAGS})
    scored = learning.score_naive_bayes(examples, weights).collect()
    for r in scored:
        a, b = prior, 1 - prior
        for f in RISK_FLAGS:
            a *= share[f][0] if r[f] else 1 - share[f][0]
            b *= share[f][1] if r[f] else 1 - share[f][1]
        assert r.posterior == pytest.approx(a / (a + b))
    wins = sum((h.risk > l.risk) + 0.5 * (h.risk == l.risk) for h in high for l in low)
    auc = learning.roc_auc(examples, "risk", "high_risk").first()
    assert (auc.examples, auc.positives) == (len(rows), len(high))
    assert auc.auc == pytest.approx(wins / len(high) / len(low))
    assert learning.roc_auc(examples.where("high_risk"), "risk", "high_risk").first().auc is None


def test_stress_model_is_the_best_fit(examples):
    """At the minimum the loss has no slope; a feature that never changes gets no weight."""
    names = ["hr", "hrv_ms", "stress"]
    model = {r.term: r for r in learning.fit_logistic(examples, "stressed", names, 0.005).collect()}
    rows = [r for r in examples.collect() if r.stressed is not None]
    x, y = np.array([[r[n] for n in names] for r in rows]), np.array([float(r.stressed) for r in rows])
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    w = np.array([model[n].weight for n in names])
    error = 1 / (1 + np.exp(-(x @ w + model["intercept"].weight))) - y
    assert error.mean() == pytest.approx(0, abs=1e-5)
    assert x.T @ error / len(y) + 2 * 0.005 * w == pytest.approx(np.zeros(3), abs=1e-5)
    assert w[1] == 0 and w[0] > 0


def test_learning_jobs_use_the_labelled_frames(spark, sf001, frames):
    ok = {(r.recording, r.frame_no) for r in frames if r.status == "ok"}
    assert {r.factor for r in learning.fit_risk_naive_bayes(spark, sf001).collect()} == set(RISK_FLAGS)
    scores = learning.score_naive_bayes_risk(spark, sf001).collect()
    assert {(r.recording, r.frame_no) for r in scores} == ok
    labels = spark.read.parquet(os.path.join(sf001, "frame_labels.parquet")).distinct().collect()
    want = [r.high_risk for r in labels if (r.file_name[4:], r.frame_no) in ok and r.high_risk is not None]
    found = learning.evaluate_risk_score(spark, sf001).first()
    assert (found.examples, found.positives) == (len(want), sum(want))


def test_cohorts(spark, sf001, frames):
    people = {r.subject_id: r for r in spark.read.parquet(os.path.join(sf001, "subjects.parquet")).collect()}
    groups = defaultdict(list)
    for r in frames:
        if r.status == "ok" and r.subject_id in people:
            sex, year = people[r.subject_id].sex, people[r.subject_id].birth_year
            decade = None if year is None else year // 10 * 10
            for key in (("sex_decade", sex, decade), ("sex", sex, None), ("all", None, None)):
                groups[key].append(r)
    found = {(r.level, r.sex, r.decade): r[3:] for r in reports.cohort_rollup(spark, sf001).collect()}
    assert_close(found, {key: (
        len({r.subject_id for r in rows}), len(rows), mean([r.hr for r in rows]), mean([r.risk for r in rows]),
        mean([r.systolic for r in rows if r.systolic is not None])) for key, rows in groups.items()})


def test_ingest_quality_moves_no_row_per_line(spark, tmp_path, capsys):
    lines = [(1, "ecg/1/a.csv", n, f"{n},{'x' if n % 50 == 0 else n}" + "\r" * (n == 130)) for n in range(1, 131)]
    spark.createDataFrame(lines + lines[60:70], "subject_id long, file_name string, line_no int, line string").write.parquet(
        str(tmp_path / "ecg_lines.parquet"))
    spark.createDataFrame([], "subject_id long, file_name string, line_no int, line string").write.parquet(
        str(tmp_path / "abp_lines.parquet"))
    report = reports.ingest_quality_report(spark, str(tmp_path))
    assert tuple(report.first()) == (1, "ecg/1/a.csv", 130, 10, 128, 2, 0, False, 0, True)
    report.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("line_no#" in line.split("ENSURE")[0] and "FLOOR" not in line for line in exchanges)
