"""States that end after an idle time equal a plain walk over each sender's messages."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pulseframe.streaming import expiry
from pulseframe.streaming.state import rmssd
from pulseframe.streaming.store import Store

IDLE = 600
START = datetime(2026, 3, 2, 23, 0, tzinfo=timezone.utc)


def messages():
    """Made up for this test: (sender, partition, offset, seconds, RR values or None), late ones among them."""
    rng, rows, clock = random.Random(7), [], defaultdict(int)
    for offset in range(160):
        sender = rng.choice(["a", "b", "busy", "busy", None])
        clock[sender] += rng.choice([5, 5, 30, 600, 600.000001, 900, 2500])
        late = rng.choice([0, 0, 0, 0, 700, 4000])
        rr = [rng.randint(200, 500) for _ in range(rng.randint(1, 5))] if rng.random() < 0.8 else None
        rows.append((sender, offset % 2, offset, max(clock[sender] - late, 0), rr))
    return rows


def frames(spark, rows):
    made = [(s, p, o, START + timedelta(seconds=t), "ok" if rr else "malformed", rr) for s, p, o, t, rr in rows]
    return spark.createDataFrame(made, "subject_key string, partition int, offset long, timestamp timestamp, "
                                       "status string, rr array<int>")


def expired_by_a_plain_walk(rows, idle):
    newest, by_sender, found = max(r[3] for r in rows), defaultdict(list), set()
    for row in rows:
        by_sender[row[0]].append(row)
    for sender, sent in by_sender.items():
        sent.sort(key=lambda r: r[3])
        groups = [[sent[0]]]
        for row in sent[1:]:
            if round((row[3] - groups[-1][-1][3]) * 1e6) > idle * 10**6:
                groups.append([])
            groups[-1].append(row)
        for group in groups:
            if round((newest - group[-1][3]) * 1e6) <= idle * 10**6:
                continue
            history, before, counter = [], None, 0
            for row in sorted(group, key=lambda r: r[1:3]):
                if row[4]:
                    history = (history + row[4])[-50:]
                    hrv = rmssd(history)
                    counter = max(1, counter + (1 if hrv is not None and hrv < 0.95 * (before or 0.0) else -1))
                    before = hrv
            found.add((sender, round(group[0][3] * 1e6), round(group[-1][3] * 1e6), len(group), tuple(history),
                       None if before is None else round(before, 9), counter))
    return found


def stored(store):
    start = int(START.timestamp() * 10**6)
    rows = store.read("expired", expiry.STATES).withColumns(
        {c: F.unix_micros(c) - start for c in ("first_ts", "last_ts")}).collect()
    return {(r.subject_key, r.first_ts, r.last_ts, r.messages, tuple(r.history or ()),
             None if r.prev_hrv is None else round(r.prev_hrv, 9), r.counter or 0) for r in rows}


@pytest.mark.parametrize("order", ["as sent", "mixed"])
def test_expired_states_for_any_order_and_across_restarts(spark, tmp_path, order):
    rows = messages()
    sent = rows if order == "as sent" else random.Random(8).sample(rows, len(rows))
    for i in range(0, len(sent), 40):  # a new object each time, as after a restart; some messages come twice
        store = Store(spark, str(tmp_path))
        expiry.add_frames(store, frames(spark, sent[max(0, i - 3):i + 40]), IDLE)
        known = sent[:i + 40]
        if i in (40, 120):
            assert stored(store) == expired_by_a_plain_walk(known, IDLE)
    # What has expired is no longer in the running job's table.
    live = store.read("live", expiry.STATES)
    newest = START + timedelta(seconds=max(r[3] for r in rows))
    assert live.where(F.unix_micros(F.lit(newest)) - F.unix_micros("last_ts") > IDLE * 10**6).isEmpty()
    assert live.agg(F.sum("messages")).first()[0] + sum(r[3] for r in stored(store)) == len(rows)


def test_a_longer_idle_time_adds_no_end(spark, tmp_path):
    rows, ends = messages(), []
    for idle in (600, 1200):
        store = Store(spark, str(tmp_path / str(idle)))
        expiry.add_frames(store, frames(spark, rows), idle)
        assert stored(store) == expired_by_a_plain_walk(rows, idle)
        ends.append({(r[0], r[2]) for r in stored(store)})
    assert ends[1] < ends[0]
