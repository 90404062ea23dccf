"""Messages are kept once, whatever comes again and in whatever order."""

import random

import pytest

from pulseframe.sources.messages import MESSAGE_SCHEMA
from pulseframe.streaming import arrivals
from pulseframe.streaming.store import Store


def test_each_message_once_without_reading_stored_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "BLOCK_OFFSETS", 10)
    rng = random.Random(12)
    rows = [(topic, p, o, None, None if o % 7 == 0 else "k", f"made-up text {topic} {p} {o}")
            for topic in ("ecg-frames", "bp/frames") for p in (0, 1) for o in range(40) if o % 13]
    sent = rows + rng.choices(rows, k=60)
    rng.shuffle(sent)
    read = []
    plain = Store.read
    monkeypatch.setattr(Store, "read", lambda self, table, *args: (read.append(table), plain(self, table, *args))[1])
    for i in range(0, len(sent), 80):
        path = str(tmp_path / f"batch-{i}")
        spark.createDataFrame(sent[i:i + 80], MESSAGE_SCHEMA).write.parquet(path)
        for _ in range(1 + (i == 80)):  # one batch is handed over twice
            arrivals.add_messages(Store(spark, str(tmp_path / "t")), spark.read.schema(MESSAGE_SCHEMA).parquet(path))
    assert set(read) == {"applied"}
    store = Store(spark, str(tmp_path / "t"))
    assert sorted(map(tuple, plain(store, "messages", MESSAGE_SCHEMA).collect()), key=repr) == sorted(rows, key=repr)
    ranges = plain(store, "applied", arrivals.RANGES).collect()
    covered = sorted((r.topic, r.partition, o) for r in ranges for o in range(r.first, r["last"] + 1))
    assert covered == sorted(r[:3] for r in rows)
    # Blocks of 10 offsets, of which 0, 13, 26 and 39 never came.
    assert len(ranges) == 4 * 6


@pytest.mark.parametrize("spans, want", [([(1, 3), (4, 5), (7, 7)], [(1, 5), (7, 7)]), ([(1, 9), (2, 3), (10, 10)], [(1, 10)])])
def test_ranges_that_touch_are_joined(spark, spans, want):
    rows = spark.createDataFrame([("t", 0, 0, a, b) for a, b in spans], arrivals.RANGES)
    assert sorted((r.first, r["last"]) for r in arrivals.merged_ranges(rows).collect()) == want
