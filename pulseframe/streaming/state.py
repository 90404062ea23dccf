"""Per-subject variability and stress state carried across micro-batches.

Analytic window functions do not run on streams, so the history of the batch
jobs (last 50 RR intervals, previous HRV, stress counter) is kept in Spark's
state store, one state per subject key, checkpointed with the query.  The
state function only walks a subject's new frames of one micro-batch in
(partition, offset) order; everything per frame was computed upstream by
built-in expressions, and the exchange into the state operator carries RR
arrays and scalars only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from ..config import HRV_DROP_RATIO, MS_PER_SAMPLE, RR_HISTORY

STATE_SCHEMA = StructType([
    StructField("history", ArrayType(IntegerType())),
    StructField("prev_hrv", DoubleType()),
    StructField("counter", IntegerType()),
    StructField("parts", ArrayType(IntegerType())),
    StructField("last_offsets", ArrayType(LongType())),
])

OUTPUT_SCHEMA = StructType([
    StructField("subject_key", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("status", StringType()),
    StructField("hr", DoubleType()),
    StructField("hrv_samples", DoubleType()),
    StructField("hrv_ms", DoubleType()),
    StructField("counter", IntegerType()),
    StructField("stress", DoubleType()),
    StructField("history_after", ArrayType(IntegerType())),
    StructField("prev_hrv_after", DoubleType()),
    StructField("counter_after", IntegerType()),
    StructField("risk", DoubleType()),
])

# Explicit column types, so a batch whose optional values are all missing
# still has numeric columns (missing values become nulls).
OUTPUT_DTYPES = {
    "partition": "int32", "offset": "int64", "hr": "float64", "hrv_samples": "float64",
    "hrv_ms": "float64", "counter": "Int32", "stress": "float64", "prev_hrv_after": "float64",
    "counter_after": "int32", "risk": "float64",
}

INPUT_COLUMNS = ("subject_key", "partition", "offset", "timestamp", "status", "hr", "rr", "risk")


def rmssd(history: list[int]) -> float | None:
    """Root mean square of successive differences; None below two values."""
    m = len(history)
    if m < 2:
        return None
    total = 0.0
    for i in range(1, m):
        d = float(history[i] - history[i - 1])
        total = total + d * d
    return math.sqrt(total / (m - 1))


def advance_subject(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
                    ) -> Iterator[pd.DataFrame]:
    """Apply one subject's new frames, in (partition, offset) order, to its state.

    A frame at or before the last offset already applied in its partition is a
    redelivered copy: it changes nothing and gives no row.  Rejected frames
    change nothing either.
    """
    if state.exists:
        history, prev_hrv, counter, parts, offs = state.get
        history = list(history or [])
        last = dict(zip(parts or [], offs or []))
    else:
        history, prev_hrv, counter, last = [], None, 0, {}
    frames = pd.concat(list(pdfs), ignore_index=True)
    frames = frames.sort_values(["partition", "offset"], kind="mergesort")
    out = []
    subject = key[0]
    for row in frames.itertuples(index=False):
        part, off = int(row.partition), int(row.offset)
        status, hr, hrv, cnt, stress, risk = row.status, None, None, None, None, None
        if part in last and off <= last[part]:
            continue
        last[part] = off
        if status == "ok":
            history = (history + [int(v) for v in row.rr])[-RR_HISTORY:]
            hrv = rmssd(history)
            before = prev_hrv if prev_hrv is not None else 0.0
            step = 1 if (hrv is not None and hrv < HRV_DROP_RATIO * before) else -1
            counter = max(1, counter + step)
            prev_hrv = hrv
            hr, cnt, stress = float(row.hr), counter, min(counter, 10) / 10.0
            risk = float(row.risk)
        out.append((
            subject, part, off, row.timestamp, status, hr, hrv,
            None if hrv is None else hrv * MS_PER_SAMPLE, cnt, stress,
            list(history), prev_hrv, counter, risk,
        ))
    state.update((history, prev_hrv, counter, list(last.keys()), list(last.values())))
    result = pd.DataFrame(out, columns=[f.name for f in OUTPUT_SCHEMA.fields])
    yield result.astype(OUTPUT_DTYPES)
