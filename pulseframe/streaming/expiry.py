"""Variability and stress states that end when their sender falls silent.

A state covers a sender's messages without a pause longer than the idle time.
Live states are in the table ``live`` of a ``Store``; once the newest message of all
senders is more than the idle time later, a state moves to the table ``expired``, and
the running job no longer reads it.  A late message belongs to the state whose time
it falls into: that state is computed again from its stored messages, even if it has
expired, and takes in the state next to it where the message closes the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import join_null_safe
from ..operators.variability import add_variability_chunked
from ..plans.message_results import OFFSET_BLOCK
from ..tables import cut_lineage
from .store import PART, Store, names_of

SENDER_PARTS = 16
FRAME_COLUMNS = ("subject_key", "partition", "offset", "timestamp", "status", "rr")
FRAMES = "subject_key string, partition int, offset bigint, timestamp timestamp, status string, rr array<int>, hour bigint"
STATES = ("subject_key string, first_ts timestamp, last_ts timestamp, messages bigint, "
          "last struct<partition: int, offset: bigint>, history array<int>, prev_hrv double, counter int")
ONCE = ["partition", "offset"]
SPAN = ["subject_key", "first_ts"]


def _sender_part():
    return F.pmod(F.xxhash64(F.coalesce("subject_key", F.lit(""))), F.lit(SENDER_PARTS)).cast("string")


def _hour(column: str):
    return F.floor(F.unix_micros(column) / F.lit(3_600_000_000))


def _of_hours(store: Store, rows: DataFrame) -> DataFrame:
    """Stored messages of the hours that ``rows`` name; every commit adds a part to its hours."""
    hours = {str(r[0]) for r in rows.select("hour").distinct().collect()}
    return store.read("frames", FRAMES, [p for p in store.parts("frames") if p.split("_")[0] in hours])


def _merged(spans: DataFrame, key: list[str], idle: int) -> DataFrame:
    """Join the spans of a key that lie no more than ``idle`` microseconds apart."""
    order = Window.partitionBy(*key).orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first_ts") - F.unix_micros(before) > idle, F.lit(True))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
    return numbered.groupBy(*key, "span").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.min("first").alias("first"),
        F.sum("states").alias("states"), F.first("old", ignorenulls=True).alias("old")).drop("span")


def _placed(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Each message with the ``first_ts`` of the span that it lies in."""
    hours = spans.select("subject_key", "first_ts", "last_ts", F.explode(F.sequence(
        _hour("first_ts"), _hour("last_ts"))).alias("hour"))
    return (join_null_safe(rows, hours, ["subject_key", "hour"])
            .where("timestamp between first_ts and last_ts").select(*FRAME_COLUMNS, "first_ts"))


def _states(store: Store, new: DataFrame, spans: DataFrame) -> DataFrame:
    """The states of spans with new messages."""
    # Messages that follow a state's last one continue from it; all else starts anew.
    follows = F.coalesce((F.col("states") == 1) & (F.col("old.last") < F.col("first")), F.lit(False))
    spans = cut_lineage(spans.withColumn("follows", follows))
    again = spans.where("states > 0 and not follows")
    rows = _placed(new, spans)
    if not again.isEmpty():
        hours = again.select(F.explode(F.sequence(_hour("first_ts"), _hour("last_ts"))).alias("hour"))
        rows = rows.union(_placed(_of_hours(store, hours), again))
    start = spans.where("follows").select(*SPAN, "old.history", "old.prev_hrv", "old.counter")
    ok = F.col("status") == "ok"
    scored = add_variability_chunked(
        rows.withColumn("block", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))), SPAN, ["partition", "block"],
        ["offset"], ok, start=start)
    place = F.struct(*ONCE)
    found = scored.groupBy(*SPAN).agg(
        F.count("*").alias("n"), F.max(place).alias("newest"),
        F.max_by(F.struct("history", F.col("hrv_samples").alias("prev_hrv"), "counter"), F.when(ok, place)).alias("state"))
    old = F.when(F.col("follows"), F.col("old"))
    state = F.coalesce("state", F.struct(old["history"].alias("history"), old["prev_hrv"].alias("prev_hrv"),
                                         old["counter"].alias("counter")))
    return join_null_safe(spans, found, SPAN).select(
        *SPAN, "last_ts", (F.col("n") + F.coalesce(old["messages"], F.lit(0))).alias("messages"),
        F.col("newest").alias("last"), state.alias("state")).select("*", "state.*").drop("state")


def add_frames(store: Store, frames: DataFrame, idle_seconds: int) -> None:
    """Take analysed ECG messages (``FRAME_COLUMNS``) into the tables ``live`` and ``expired``.

    Messages that are there already change nothing.  The result is the same for any
    order of arrival.  ``frames`` is read several times: pass a stored table.
    """
    idle = idle_seconds * 1_000_000
    new = frames.dropDuplicates(ONCE).withColumn("hour", _hour("timestamp"))
    new = cut_lineage(new.join(_of_hours(store, new).select(*ONCE), ONCE, "left_anti"))
    newest = new.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return
    clock = store.read("clock", "newest timestamp").first()
    expired_parts: set[str] = set()
    if clock is not None:
        # Only a message from before the newest one can belong to a state that has expired.
        late = new.where(F.col("timestamp") < F.lit(clock.newest)).groupBy(_sender_part().alias("of")).agg(
            F.min(_day(F.unix_micros("timestamp") - idle)).alias("day")).collect()
        since = {r["of"]: r["day"] for r in late}
        expired_parts = {part for part in store.parts("expired")
                         if int(part.split("_")[1]) >= since.get(part.split("_")[0], 1 << 62)}
        newest = max(newest, clock.newest)
    known = cut_lineage(store.read("live", STATES).union(store.read("expired", STATES, expired_parts)))

    place, no_state = F.struct(*ONCE), F.lit(None).cast(known.select(F.struct("*")).schema[0].dataType)
    points = new.select("subject_key", "hour", F.col("timestamp").alias("first_ts"), F.col("timestamp").alias("last_ts"),
                        place.alias("first"), F.lit(0).alias("states"), no_state.alias("old"))
    # Merged within each hour first, so that a busy sender is not one task.
    points = _merged(points, ["subject_key", "hour"], idle).drop("hour")
    states = known.select(*SPAN, "last_ts", F.lit(None).cast("struct<partition: int, offset: bigint>").alias("first"),
                          F.lit(1).alias("states"), F.struct(*known.columns).alias("old"))
    spans = cut_lineage(_merged(points.unionByName(states), ["subject_key"], idle))
    changed = _states(store, new, spans.where("first is not null"))
    states = spans.where("first is null").select("old.*").unionByName(changed)
    silent = F.unix_micros(F.lit(newest)) - F.unix_micros("last_ts") > idle
    states = cut_lineage(states.withColumn("silent", silent).withColumn(PART, _expired_part()))
    over = states.where("silent").drop("silent")
    beside = store.read("expired", STATES, set(names_of(over)) - expired_parts).withColumn(PART, _expired_part())
    store.commit(
        gone={"live": store.parts("live"), "expired": expired_parts},
        frames=new.withColumn(PART, F.concat_ws("_", "hour", F.lit(store.version + 1))),
        expired=over.unionByName(beside),
        live=states.where("not silent").drop("silent").withColumn(PART, _sender_part()),
        clock=store.spark.createDataFrame([(newest, "all")], f"newest timestamp, {PART} string"))


def _day(micros):
    return F.floor(micros / F.lit(86_400_000_000))


def _expired_part():
    return F.concat_ws("_", _sender_part(), _day(F.unix_micros("last_ts")))
