"""Approximate reports stay within their stated error of exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from pulseframe.plans import messages, recordings, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ok = recordings.analyze_recordings(spark, data_dir).where(F.col("status") == "ok")
    hrs = {}
    for r in ok.select("subject_id", "hr").collect():
        hrs.setdefault(r.subject_id, []).append(r.hr)
    got = {r.subject_id: r for r in reports.hr_percentiles_approx(spark, data_dir).collect()}
    assert set(got) == set(hrs)
    for subject, values in hrs.items():
        values.sort()
        n = len(values)
        assert got[subject].n == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact = max(1, math.ceil(q * n))
            value = got[subject][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (subject, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_senders_exact_when_small(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    msgs = messages.messages(spark, data_dir).where(
        (F.col("topic") == "ecg-frames") & F.col("key").isNotNull()
    ).withColumn("hour", F.date_trunc("hour", "timestamp"))
    exact = {r.hour: (r.s, r.m) for r in msgs.groupBy("hour").agg(
        F.countDistinct("key").alias("s"),
        F.countDistinct("partition", "offset").alias("m")).collect()}
    got = {r.hour: (r.senders, r.messages) for r in
           messages.distinct_senders_approx(spark, data_dir).collect()}
    assert got == exact
