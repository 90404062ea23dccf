"""Refreshing stored recording results replaces only the recordings present."""

import os
import tempfile

from pyspark.sql import functions as F

from pulseframe.plans import recordings as R
from pulseframe.plans.results_table import STORED_COLUMNS, refresh


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_is_idempotent_and_leaves_others(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="results-"), "table")
    full = R.analyze_recordings(spark, sf001)
    recs = sorted(r.recording for r in full.select("recording").distinct().collect())
    first = rows(refresh(spark, full, table))
    assert len(first) == full.count()
    again = rows(refresh(spark, R.analyze_recordings(spark, sf001), table))
    assert again == first
    # Refresh one recording from a changed input: only its rows change.
    target = recs[0]
    changed = full.where(F.col("recording") == target).withColumn("hr", F.lit(1.0))
    refresh(spark, changed, table)
    stored = spark.read.parquet(table)
    assert stored.count() == len(first)
    assert stored.where((F.col("recording") == target) & (F.col("hr") != 1.0)).count() == 0
    others = rows(stored.where(F.col("recording") != target).drop("day"))
    assert others == sorted(r for r in first if r[1] != target)


def test_upload_without_a_whole_frame_clears_its_stored_rows(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="results-"), "table")
    names = [("7/20260302_1.csv",), ("7/20260303_1.csv",), ("7/20260303_2.csv",)]
    old = spark.createDataFrame(names, "recording string").select(
        *[F.col(c) if c == "recording" else F.lit(1).alias(c) for c in STORED_COLUMNS])
    refresh(spark, old, table)
    uploaded = spark.createDataFrame([("7/20260302_1.csv",), ("7/20260303_1.csv",)], "recording string")
    assert refresh(spark, old.limit(0), table, uploaded).count() == 0
    left = spark.read.parquet(table).where("recording is not null").collect()
    assert [r.recording for r in left] == ["7/20260303_2.csv"]
