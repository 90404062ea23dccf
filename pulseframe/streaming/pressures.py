"""Pairing ECG messages with the blood pressure captured closest to them, as both come in.

The two topics are joined as streams.  Watermarks let the join forget messages that
no partner in time can still reach, so its state stays small; messages later than
that do not enter it.  Those are paired as they arrive with the stored messages of the
hours around them, so no pair is lost.  Either way only the nearest partner is kept.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BP_TOPIC, ECG_TOPIC
from ..plans.message_results import bp_pressure, nearest_pressure
from ..tables import cut_lineage
from . import stages as P
from .results import PART_OFFSETS
from .store import PART, Store, names_of, part_of

WINDOW_SECONDS = 2.5
LATENESS_SECONDS = 600

ECG = "key string, partition int, offset bigint, timestamp timestamp"
BP = f"{ECG}, systolic double, diastolic double"
PRESSURES = ("partition int, offset bigint, gap bigint, bp_partition int, bp_offset bigint, "
             "systolic double, diastolic double")
ONCE = ["partition", "offset"]


def follow_pressures(store: Store, messages: DataFrame, checkpoints: str, lateness: int = LATENESS_SECONDS) -> None:
    """Take all new messages into the tables ``ecg``, ``bp`` and ``pressures``."""
    ecg = messages.where(F.col("topic") == ECG_TOPIC).select("key", "partition", "offset", "timestamp")
    bp = bp_pressure(messages.where(F.col("topic") == BP_TOPIC))

    delay = f"{lateness} seconds"
    partner = bp.toDF("bp_key", "bp_partition", "bp_offset", "bp_timestamp", "systolic", "diastolic")
    in_time = F.expr(f"""key = bp_key and bp_timestamp >= timestamp - interval {WINDOW_SECONDS} seconds
                         and bp_timestamp <= timestamp + interval {WINDOW_SECONDS} seconds""")
    pairs = ecg.withWatermark("timestamp", delay).join(partner.withWatermark("bp_timestamp", delay), in_time)
    gap = F.abs(F.unix_micros("timestamp") - F.unix_micros("bp_timestamp"))
    pairs = pairs.select("partition", "offset", gap.alias("gap"), "bp_partition", "bp_offset", "systolic", "diastolic")
    P.run_batches(pairs, lambda batch: _keep_nearest(store, batch), os.path.join(checkpoints, "join"))

    none = [F.lit(None).cast("double").alias(name) for name in ("systolic", "diastolic")]
    arrivals = ecg.select("*", *none, F.lit(True).alias("is_ecg")).union(bp.select("*", F.lit(False)))
    P.run_batches(arrivals, lambda batch: _arrive(store, batch, lateness), os.path.join(checkpoints, "arrivals"))


def paired(store: Store) -> DataFrame:
    """Every ECG message once, with its pressure or nulls."""
    nearest = store.read("pressures", PRESSURES).drop("gap")
    return store.read("ecg", ECG).dropDuplicates(ONCE).join(nearest, ONCE, "left").select(
        "key", "partition", "offset", "timestamp", "bp_partition", "bp_offset", "systolic", "diastolic")


def _nearest(store: Store, pairs: DataFrame) -> DataFrame:
    """The parts of ``pressures`` that ``pairs`` belong to, each message with its nearest partner so far."""
    part = part_of("partition", F.floor(F.col("offset") / F.lit(PART_OFFSETS)))
    pairs = cut_lineage(pairs.select("*", part))
    stored = store.read("pressures", PRESSURES, names_of(pairs)).select("*", part)
    order = F.struct("gap", "bp_partition", "bp_offset")
    value = F.struct("gap", "bp_partition", "bp_offset", "systolic", "diastolic")
    return stored.unionByName(pairs).groupBy(*ONCE, PART).agg(F.min_by(value, order).alias("v")).select(*ONCE, "v.*", PART)


def _keep_nearest(store: Store, pairs: DataFrame) -> None:
    if not pairs.isEmpty():
        store.commit(pressures=_nearest(store, pairs))


def _arrive(store: Store, batch: DataFrame, lateness: int) -> None:
    """Store new messages of both topics by hour, and pair those that the join may have skipped."""
    newest = batch.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return
    clock = store.read("clock", "newest timestamp").first()
    newest = max(newest, clock.newest) if clock else newest
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    part = F.concat_ws("_", hour, F.lit(store.version + 1)).alias(PART)
    tables = {
        "ecg": batch.where("is_ecg").select("key", *ONCE, "timestamp", part),
        "bp": batch.where("not is_ecg").drop("is_ecg").select("*", part),
        "clock": store.spark.createDataFrame([(newest, "all")], f"newest timestamp, {PART} string"),
    }
    late = batch.where(_age(newest) > F.lit((lateness - WINDOW_SECONDS) * 1e6))
    if not late.isEmpty():
        near = late.select(F.explode(F.array(hour - 1, hour, hour + 1)).alias("hour")).distinct().collect()
        hours = {str(r.hour) for r in near}
        around = {name: store.read(name, schema, [p for p in store.parts(name) if p.split("_")[0] in hours]).unionByName(
            tables[name].drop(PART)).dropDuplicates(ONCE) for name, schema in (("ecg", ECG), ("bp", BP))}
        late_ecg = late.where("is_ecg").select("key", *ONCE, "timestamp")
        late_bp = late.where("not is_ecg").drop("is_ecg")
        found = nearest_pressure(late_ecg.dropDuplicates(ONCE), around["bp"], WINDOW_SECONDS).union(
            nearest_pressure(around["ecg"], late_bp.dropDuplicates(ONCE), WINDOW_SECONDS)).where("bp_offset is not null")
        tables["pressures"] = _nearest(store, found.drop("key", "timestamp"))
    store.commit(**tables)


def _age(newest: datetime):
    return F.unix_micros(F.lit(newest)) - F.unix_micros("timestamp")
