"""Result tables that follow the stream: any order, restarts, replays, and what is read and kept."""

import os
import random

import pytest
from pyspark.sql import functions as F

from pulseframe.config import RISK_FLAGS
from pulseframe.plans.message_results import with_history
from pulseframe.streaming import results
from pulseframe.streaming.store import PART, Store

VALUES = ["subject_key", "partition", "offset", "status", "hr", "hrv_samples", "counter", "stress"]


def frames(spark, rows):
    """Analysed messages made up for these tests: (sender, partition, offset, RR values or None)."""
    made = [(s, p, o, 1_772_409_600 + 5 * o, "ok" if rr else "no_peaks", 60.0 if rr else None, rr, 0.5 if rr else None)
            for s, p, o, rr in rows]
    found = spark.createDataFrame(made, "subject_key string, partition int, offset long, ts long, status string, "
                                        "hr double, rr array<int>, risk double")
    found = found.withColumn("timestamp", F.timestamp_seconds("ts")).withColumns({f: F.lit(False) for f in RISK_FLAGS})
    return found.select(*results.FRAME_COLUMNS)


@pytest.fixture(scope="module")
def history():
    rng = random.Random(5)
    rows = []
    for partition in range(3):
        for offset in range(60):
            sender = rng.choice(["busy", "busy", None, f"only-{partition}"])
            rows.append((sender, partition, offset, [rng.randint(200, 500) for _ in range(rng.randint(1, 6))]
                         if rng.random() < 0.8 else None))
    return rows


def listed(df, columns=VALUES):
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.mark.parametrize("order", ["as sent", "backwards", "mixed"])
def test_results_do_not_depend_on_order_or_batches(spark, tmp_path, monkeypatch, history, order):
    monkeypatch.setattr(results, "PART_OFFSETS", 16)
    rows = list(history)
    if order == "backwards":
        rows.reverse()
    elif order == "mixed":
        random.Random(6).shuffle(rows)
    for i in range(0, len(rows), 90):
        # A new object each time, as after a restart; each batch repeats some earlier messages.
        results.add_frames(Store(spark, str(tmp_path / "t")), frames(spark, rows[max(0, i - 5):i + 90]), publish=True)
    store = Store(spark, str(tmp_path / "t"))
    want = with_history(frames(spark, history))
    assert listed(store.read("results", results.RESULTS)) == listed(want)

    last = {}
    for r in want.where("status = 'ok'").orderBy("partition", "offset").collect():
        last[r.subject_key] = (r.history, r.hrv_samples, r.counter)
    got = {r.subject_key: tuple(r.state) for r in store.read("senders", results.SENDERS).collect()}
    assert {k: v for k, v in got.items() if v[0] is not None} == last

    sent = store.read("published", results.PUBLISHED)
    if order == "as sent":
        assert sent.groupBy("partition", "offset", "hr", "hrv_ms", "stress").count().where("count > 1").isEmpty()
    newest = sent.groupBy("partition", "offset").agg(F.max_by(F.struct("hrv_ms", "stress"), "sent").alias("v"))
    assert listed(newest.select("partition", "offset", "v.*"), ["partition", "offset", "hrv_ms", "stress"]) == listed(
        want, ["partition", "offset", "hrv_ms", "stress"])


def test_a_late_message_touches_only_its_senders_later_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "PART_OFFSETS", 10)
    store = Store(spark, str(tmp_path))
    rows = [("ab"[o % 2], 0, o, [300 + o, 310]) for o in range(50) if o != 24]
    rows += [("c", 1, o, [300 + o]) for o in range(30)]
    results.add_frames(store, frames(spark, rows))
    before, read = dict(store.tables["results"]), []
    plain = Store.read
    monkeypatch.setattr(Store, "read", lambda self, table, schema, parts=None: (
        read.append((table, parts)), plain(self, table, schema, parts))[1])
    results.add_frames(store, frames(spark, [("a", 0, 24, [500, 200])]))
    changed = {part for part, folder in store.tables["results"].items() if before.get(part) != folder}
    assert changed == {"0_2", "0_3", "0_4"}
    assert {p for table, parts in read if table == "results" for p in parts} == changed
    # The next message in order reads nothing but its own part.
    read.clear()
    results.add_frames(store, frames(spark, [("a", 0, 50, [400])]))
    assert {p for table, parts in read if table == "results" for p in parts} <= {"0_5"}


def test_files_stay_bounded_and_replays_change_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    batches = [frames(spark, [("a", 0, o, [300, 320 + o]), ("b", 0, o + 100, None)]) for o in range(9)]
    for batch in batches[:3]:
        results.add_frames(store, batch)
    count = lambda: sum(len([f for f in files if f.endswith(".parquet")]) for _, _, files in os.walk(tmp_path))
    early = count()
    for batch in batches[3:]:
        results.add_frames(store, batch)
    assert count() <= early
    tables, version = store.tables, store.version
    results.add_frames(store, batches[4])
    assert (store.tables, store.version) == (tables, version)


def test_a_commit_that_stops_halfway_is_not_seen(spark, tmp_path):
    rows = lambda n: spark.createDataFrame([(n, "x")], f"n long, {PART} string")
    store = Store(spark, str(tmp_path))
    store.commit(one=rows(1), two=rows(1))
    with pytest.raises(Exception):
        store.commit(one=rows(2), two=rows(2).select("n", F.raise_error(F.lit("made to fail")).alias(PART)))
    again = Store(spark, str(tmp_path))
    assert [again.read(t, "n long").first().n for t in ("one", "two")] == [1, 1]
    stale = Store(spark, str(tmp_path))
    again.commit(one=rows(3))
    with pytest.raises(RuntimeError):  # two jobs on one folder do not overwrite each other
        stale.commit(one=rows(4))
