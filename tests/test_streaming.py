"""The streaming jobs reproduce the batch definition across micro-batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseframe.plans.message_results import STORE_COLUMNS, ecg_results, nearest_bp, stored_results
from pulseframe.sources.messages import MESSAGE_SCHEMA
from pulseframe.streaming import jobs
from pulseframe.streaming import stages as P

COLUMNS = ["subject_key", "partition", "offset", "status", "hr", "hrv_samples", "counter", "stress", "risk"]


def split_messages(spark, data_dir, folder, parts):
    """Write the message table as ``parts`` files in (partition, offset) order."""
    table_path = os.path.join(data_dir, "vital_messages.parquet")
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path)
    table = pq.read_table(table_path).sort_by(
        [("partition", "ascending"), ("offset", "ascending"), ("topic", "ascending")]
    )
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return msgs, paths


def run_state(spark, source, sink, checkpoint):
    stream = P.message_stream(spark, source, max_files_per_trigger=1)
    state = P.with_state(P.analysed_messages(stream))
    P.run_to_parquet(state, "test", sink=sink, checkpoint=checkpoint)


def key(row):
    return (row["partition"], row["offset"])


def test_stream_equals_batch_across_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    msgs, paths = split_messages(spark, sf001, staged, 4)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    # First run sees half of the files, the restart sees the rest.
    for path in paths[:2]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    run_state(spark, source, sink, checkpoint)
    for path in paths[2:]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    run_state(spark, source, sink, checkpoint)

    streamed = {key(r): r for r in spark.read.parquet(sink).collect()}
    batch = ecg_results(msgs).withColumn("counter", F.col("counter")).select(*COLUMNS).collect()
    assert len(streamed) == len(batch)
    for want in batch:
        got = streamed[key(want)]
        for col in COLUMNS:
            if isinstance(want[col], float):
                assert got[col] == pytest.approx(want[col], rel=1e-12), col
            else:
                assert got[col] == want[col], col


def rows_of(df, columns):
    return sorted(map(repr, df.select(*columns).collect()))


def test_jobs_lose_nothing_in_any_order_and_resume(spark, sf001):
    """Files of a folder table, newest first and one at a time, with a stop halfway."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    table = os.path.join(scratch, "data", "vital_messages.parquet")
    staged, folder = os.path.join(scratch, "staged"), os.path.join(scratch, "work")
    os.makedirs(table)
    msgs, paths = split_messages(spark, sf001, staged, 4)
    for half in (paths[2:], paths[:2]):
        for path in reversed(half):
            os.rename(path, os.path.join(table, os.path.basename(path)))
        found = jobs.stream_vitals(spark, os.path.join(scratch, "data"), folder, max_files_per_trigger=1)
    columns = ["subject_key", "partition", "offset", "status", "hr", "hrv_samples"]
    assert rows_of(found, columns) == rows_of(ecg_results(msgs), columns)

    read = jobs.read_message_stream(spark, os.path.join(scratch, "data"), max_files_per_trigger=1)
    assert read.count() == msgs.select("topic", "partition", "offset").distinct().count()


def test_stored_results_equal_the_batch_table(spark, sf001):
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(sf001, "vital_messages.parquet"))
    assert rows_of(jobs.store_results(spark, sf001), STORE_COLUMNS) == rows_of(stored_results(msgs), STORE_COLUMNS)


@pytest.mark.parametrize("lateness", [0, 10**7])
def test_pairs_are_whole_although_messages_come_late(spark, sf001, tmp_path, lateness):
    """The newest of four files comes first, so most other messages are later than the watermark of 0 seconds."""
    table = tmp_path / "data" / "vital_messages.parquet"
    os.makedirs(table)
    msgs, _ = split_messages(spark, sf001, str(tmp_path / "by-offset"), 1)
    by_time = pq.read_table(os.path.join(sf001, "vital_messages.parquet")).sort_by([("timestamp", "descending")])
    size = -(-by_time.num_rows // 4)
    for half in (0, 2):
        for i in (half, half + 1):
            pq.write_table(by_time.slice(i * size, size), str(table / f"part-{i}.parquet"))
        found = jobs.stream_ecg_abp_join(spark, str(tmp_path / "data"), str(tmp_path / "work"), 1, lateness)
    want = nearest_bp(msgs).select(*found.columns)
    assert want.where("systolic is not null").count() > 10
    assert rows_of(found, found.columns) == rows_of(want, found.columns)
