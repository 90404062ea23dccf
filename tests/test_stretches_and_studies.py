"""Recording gaps, beat pressures, frame lengths and study exports against plain Python."""

import hashlib
import hmac
import os
import time
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pulseframe import tables
from pulseframe.operators import framing
from pulseframe.plans import recordings as R
from pulseframe.plans import reports, stretches, studies
from pulseframe.streaming import jobs


def plain_gaps(values, length, min_flat):
    """(kind, start, end) of a recording given as {position: value}."""
    found, at = [], 0
    for value, run in groupby(values.get(i) for i in range(length)):
        n = len(list(run))
        if value is None or n >= min_flat:
            found.append(("missing" if value is None else "flat", at, at + n))
        at += n
    return found


@pytest.mark.parametrize("block", [4, 7, 1 << 15])
def test_gaps_on_small_recordings(spark, monkeypatch, block):
    monkeypatch.setattr(stretches, "BLOCK", block)
    n = None
    files = {
        "ecg/1/a.csv": [(2, 1.0), (3, 1.0), (4, 1.0), (4, 1.0), (5, n), (8, 0.0), (9, -0.0), (10, 0.0), (11, 2.0)],
        "ecg/1/b.csv": [(i, float(i)) for i in range(20)],
        "ecg/2/c.csv": [(i, 5.0) for i in range(19)] + [(19, n), (40, n)],
        "ecg/2/d.csv": [(0, n)],
        "ecg/3/e.csv": [(i, float(i // 3)) for i in range(30) if i not in (13, 14, 15, 27)],
    }
    rows = [(int(name.split("/")[1]), name, i, v) for name, cells in files.items() for i, v in cells]
    samples = spark.createDataFrame(rows, "subject_id long, file_name string, sample_no long, value double")
    got = defaultdict(list)
    for r in stretches.gaps(samples, 3).orderBy("start_sample").collect():
        got[r.recording].append((r.kind, r.start_sample, r.end_sample))
        assert 0 < r.share <= r.total_share <= 1
    want = {name[4:]: plain_gaps(dict(cells), cells[-1][0] + 1, 3) for name, cells in files.items()}
    assert got == {name: found for name, found in want.items() if found}


def test_gaps_deal_blocks_to_more_tasks_as_samples_grow(spark, monkeypatch, capsys):
    monkeypatch.setattr(stretches, "TASK_ROWS", 10)
    samples = spark.range(95).selectExpr("1L subject_id", "'ecg/1/a.csv' file_name", "id sample_no", "1D value")
    stretches.gaps(samples).explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_gaps_of_uploads(spark, odd):
    values = defaultdict(dict)
    for r in R.read_ecg_csv(spark, odd).collect():
        values[r.file_name[4:]][r.sample_no] = r.value
    want = {(name, *g) for name, v in values.items() for g in plain_gaps(v, max(v) + 1, 100)}
    got = stretches.recording_gaps(spark, odd).select("recording", "kind", "start_sample", "end_sample").collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_beat_pressures(spark, sf001):
    ok = {(r.recording, r.frame_no) for r in R.validate_frames(spark, sf001).where("status = 'ok'").collect()}
    pressure = defaultdict(dict)
    for r in R.read_abp_csv(spark, sf001).where("value is not null").collect():
        pressure[r.recording][4 * r.sample_no] = r.value
    beats = reports.beat_events(spark, sf001).orderBy("recording", "sample_no").collect()
    want = {}
    for a, b in zip(beats, beats[1:]):
        if (a.recording != b.recording or b.rr_prev_ms is None
                or not {(a.recording, a.frame_no), (b.recording, b.frame_no)} <= ok):
            continue
        signal = pressure[a.recording]
        inside = [(signal[i], -i) for i in range(a.sample_no, b.sample_no) if i in signal]
        if inside:
            top, at = max(inside)
            values = [v for v, _ in inside]
            want[a.recording, a.sample_no] = (b.sample_no, top, min(values), sum(values) / len(values),
                                              2.0 * (-at - a.sample_no))
    got = {(r.recording, r.start_sample): (r.end_sample, r.systolic, r.diastolic, r.mean_pressure, r.delay_ms)
           for r in stretches.beat_pressures(spark, sf001).collect()}
    assert want and got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row), key


def test_frame_lengths(spark, sf001):
    both = studies.frame_length_comparison(spark, sf001, (2500, 1500, 2500)).collect()
    columns = ["recording", "frames", "ok_frames", "mean_hr", "max_stress", "mean_risk", "mean_systolic"]
    usual = sorted([r[c] for c in columns] for r in both if r.frame_length == 2500)
    summary = sorted([r[c] for c in columns] for r in reports.recording_summary(spark, sf001).collect())
    assert len(usual) == len(summary)
    for a, b in zip(usual, summary):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])
    frames = {(r.frame_length, r.recording): r.frames for r in both}
    whole = R.read_ecg_csv(spark, sf001).groupBy("file_name").agg(F.max("sample_no").alias("last")).collect()
    assert all(frames.get((1500, r["file_name"][4:]), 0) == (r["last"] + 1) // 1500 for r in whole)
    with pytest.raises(ValueError):
        studies.frame_length_comparison(spark, sf001, (1501,))


def test_frame_lengths_share_one_reading_of_the_lines(spark, sf001):
    both = studies.frame_length_comparison(spark, sf001, (1500, 2500))
    assert not [name for name in both.inputFiles() if "ecg_lines" in name]


def test_joined_pieces_are_the_frames_of_the_longer_length(spark):
    # Invented samples: 14 in one file, one of them twice; 9 in another, where number 4 is missing.
    rows = [(1, "ecg/1/a.csv", n, float(n) if n != 2 else None) for n in [*range(14), 3]]
    rows += [(1, "ecg/1/b.csv", n, float(-n)) for n in range(9) if n != 4]
    samples = spark.createDataFrame(rows, "subject_id long, file_name string, sample_no long, value double")
    joined = framing.join_pieces(framing.cut_frames(samples, 2), 2)
    got = sorted((r.file_name[-5:], r.frame_no, r.samples) for r in joined.collect())
    assert got == [("a.csv", 0, [0.0, 1.0, None, 3.0]), ("a.csv", 1, [4.0, 5.0, 6.0, 7.0]),
                   ("a.csv", 2, [8.0, 9.0, 10.0, 11.0]), ("b.csv", 0, [0.0, -1.0, -2.0, -3.0])]
    assert sorted(map(str, joined.collect())) == sorted(map(str, framing.cut_frames(samples, 4).collect()))


def test_keyed_hash_is_hmac(spark):
    for secret in ("short made-up key", "long made-up key " * 9):
        got = spark.range(1).select(studies.keyed_hash(F.lit("42"), secret)).first()[0]
        assert got == hmac.new(secret.encode(), b"42", hashlib.sha256).hexdigest()


def test_study_export(spark, sf001):
    export = studies.study_export(spark, sf001, "made-up key")
    results = R.recording_results(spark, sf001)
    assert export.count() == results.count()
    assert (export.select("pseudonym").distinct().count() == results.select("subject_id").distinct().count())
    assert (export.select("pseudonym", "recording_no").distinct().count()
            == results.select("recording").distinct().count())
    again = studies.study_export(spark, sf001, "made-up key").select("pseudonym").distinct()
    assert again.exceptAll(export.select("pseudonym").distinct()).isEmpty()


def test_study_export_leaves_no_file_that_names_subjects(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "work_dir", lambda spark, purpose: str(tmp_path / f"{purpose}-{time.time_ns()}"))
    export = studies.study_export(spark, sf001, "made-up key")
    folders = os.listdir(tmp_path)
    assert len(folders) == 1 and folders[0].startswith("study-export")
    assert not {"subject_id", "recording"} & set(export.columns) and export.count()
    plan = spark.range(1).select(studies.keyed_hash(F.lit("1"), "made-up key"))._jdf.queryExecution().toString()
    assert "made-up" not in plan


def test_live_report_runs_on_and_resumes(spark, sf001, tmp_path):
    """Half of the messages come while the job runs, the others after a restart."""
    table, folder = tmp_path / "data" / "vital_messages.parquet", str(tmp_path / "work")
    os.makedirs(table)
    msgs = spark.read.parquet(os.path.join(sf001, "vital_messages.parquet"))
    middle = msgs.groupBy("topic", "partition").agg(F.avg("offset").alias("middle"))
    halves = msgs.join(middle, ["topic", "partition"])
    for part in (F.col("offset") <= F.col("middle"), F.col("offset") > F.col("middle")):
        query = jobs.start_report(spark, str(tmp_path / "data"), folder, every="1 second")
        query.processAllAvailable()
        halves.where(part).select(*msgs.columns).coalesce(1).write.mode("append").parquet(str(table))
        time.sleep(1)
        query.processAllAvailable()
        assert query.isActive
        query.stop()
    lines = sorted(r.value for r in spark.read.text(os.path.join(folder, "lines")).collect())
    settled = jobs.stream_report(spark, sf001)
    assert lines == sorted(r.line for r in settled.collect())
    assert settled.count() == msgs.where("topic = 'ecg-frames'").select("partition", "offset").distinct().count()
