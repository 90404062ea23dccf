"""Per-message results that follow the stream, and the state of every sender.

Three tables are kept in one ``Store``:

* ``results``: one row per ECG message, in parts by topic partition and range of offsets;
* ``states``: each sender's history after every such range in which it has usable messages;
* ``senders``: each sender's latest state, position and vitals, in parts by a hash of the key.

New messages normally follow all that a sender has sent before; they continue from
the sender's latest state and nothing older is read.  Where a message comes before
others that are already there (it was late, or the sender uses several
partitions), the sender's results are computed again from its range of offsets on.
The tables are therefore the same for any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RISK_FLAGS
from ..operators.ordering import join_null_safe
from ..plans.message_results import with_history
from ..tables import cut_lineage
from .store import PART, Store, names_of, part_of

PART_OFFSETS = 1 << 16
SENDER_PARTS = 16

FRAME_COLUMNS = ("subject_key", "partition", "offset", "timestamp", "status", "hr", "rr", "risk", *RISK_FLAGS)
RESULTS = ("subject_key string, partition int, offset bigint, block bigint, timestamp timestamp, status string, hr double, "
           "rr array<int>, risk double, " + "".join(f"{flag} boolean, " for flag in RISK_FLAGS)
           + "hrv_samples double, hrv_ms double, counter int, stress double")
STATE = "history array<int>, prev_hrv double, counter int"
STATES = f"subject_key string, partition int, block bigint, {STATE}"
SENDERS = ("subject_key string, last struct<partition: int, offset: bigint>, last_seen timestamp, "
           "state struct<history: array<int>, prev_hrv: double, counter: int>, "
           "ok struct<partition: int, offset: bigint, timestamp: timestamp, hr: double, stress: double, risk: double>")
PUBLISHED = ("subject_key string, partition int, offset bigint, status string, hr double, hrv_ms double, "
             "stress double, risk double, sent bigint")
ONCE = ["partition", "offset"]
CHUNK = ["subject_key", "partition", "block"]


def _sender_part():
    return F.pmod(F.xxhash64(F.coalesce("subject_key", F.lit(""))), F.lit(SENDER_PARTS)).cast("string").alias(PART)


def _placed(rows: DataFrame) -> DataFrame:
    """Add the range of offsets that each message lies in, and its part."""
    rows = rows.withColumn("block", F.floor(F.col("offset") / F.lit(PART_OFFSETS)))
    return rows.withColumn(PART, part_of("partition", "block"))


def add_frames(store: Store, frames: DataFrame, publish: bool = False) -> None:
    """Take analysed ECG messages (``FRAME_COLUMNS``) into the tables of ``store``.

    Messages that are there already change nothing.  With ``publish``, the results
    that are new or have changed are also kept in the table ``published``, under the
    number of the commit.  ``frames`` is read several times: pass a stored table.
    """
    new = _placed(frames).dropDuplicates(ONCE)
    if store.parts("results"):
        stored = store.read("results", RESULTS, names_of(new))
        new = new.join(stored.select(*ONCE), ONCE, "left_anti")
    new = cut_lineage(new)
    if new.isEmpty():
        return
    rows, start = new.drop("block", PART), None
    position = F.struct("partition", "offset")
    if store.parts("senders"):
        first = new.groupBy("subject_key").agg(F.min(position).alias("first")).withColumn(PART, _sender_part())
        known = store.read("senders", SENDERS, names_of(first))
        first = cut_lineage(join_null_safe(first, known, ["subject_key"]))
        start = first.where("last < first").select("subject_key", "state.*")
        late = first.where("last > first").select("subject_key", "first")
        if not late.isEmpty():
            earlier_state, again = _from_there_on(store, late)
            start = start.union(earlier_state)
            rows = rows.union(again.select(*rows.columns))
    scored = cut_lineage(_placed(with_history(rows, start)))

    ok = F.col("status") == "ok"
    after = F.struct("history", F.col("hrv_samples").alias("prev_hrv"), "counter")
    states = scored.where(ok).groupBy(*CHUNK, PART).agg(F.max_by(after, "offset").alias("s")).select(*CHUNK, "s.*", PART)
    senders = scored.groupBy("subject_key").agg(
        F.max(position).alias("last"), F.max("timestamp").alias("last_seen"),
        F.max_by(F.when(ok, after), F.when(ok, position)).alias("state"),
        F.max_by(F.when(ok, F.struct(*ONCE, "timestamp", "hr", "stress", "risk")), F.when(ok, position)).alias("ok"))
    changes = {
        "results": _replaced(store, "results", RESULTS, scored, ONCE),
        "states": _replaced(store, "states", STATES, states, CHUNK),
        "senders": _updated_senders(store, senders),
    }
    if publish:
        before = store.read("results", RESULTS, names_of(scored))
        values = ["subject_key", *ONCE, "status", "hr", "hrv_ms", "stress", "risk"]
        changes["published"] = (scored.select(*values).exceptAll(before.select(*values))
                                .withColumn("sent", F.lit(store.version + 1)).withColumn(PART, F.col("sent").cast("string")))
    store.commit(**changes)


def _from_there_on(store: Store, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For senders with a message before others: the state before its range, and all results from there on."""
    chunks = cut_lineage(join_null_safe(store.read("states", STATES), late, ["subject_key"]).withColumn(
        "before", F.struct("partition", "block") < F.struct("first.partition", F.floor(
            F.col("first.offset") / F.lit(PART_OFFSETS)))))
    state = (chunks.where("before").groupBy("subject_key")
             .agg(F.max_by(F.struct("history", "prev_hrv", "counter"), F.struct("partition", "block")).alias("s"))
             .select("subject_key", "s.*"))
    later = chunks.where("not before").select(*CHUNK, part_of("partition", "block"))
    rows = store.read("results", RESULTS, names_of(later)).where("status = 'ok'")
    return state, join_null_safe(rows, later.select(*CHUNK), CHUNK)


def _replaced(store: Store, table: str, schema: str, rows: DataFrame, key: list[str]) -> DataFrame:
    """The parts of a table that ``rows`` belong to, with ``rows`` in place of those of equal key."""
    stored = store.read(table, schema, names_of(rows)).withColumn(PART, part_of("partition", "block")).alias("s")
    same = F.expr(" and ".join(f"s.{c} <=> r.{c}" for c in key))
    kept = stored.join(rows.select(*key).alias("r"), same, "left_anti")
    return kept.unionByName(rows.select(*stored.columns))


def _updated_senders(store: Store, senders: DataFrame) -> DataFrame:
    senders = senders.withColumn(PART, _sender_part())
    stored = store.read("senders", SENDERS, names_of(senders)).withColumn(PART, _sender_part())
    both = stored.withColumn("new", F.lit(0)).unionByName(senders.withColumn("new", F.lit(1)))
    # Of the same message, the state computed now counts.
    latest = F.when(F.col("ok").isNotNull(), F.struct("ok.partition", "ok.offset", "new"))
    return both.groupBy("subject_key", PART).agg(
        F.max("last").alias("last"), F.max("last_seen").alias("last_seen"),
        F.max_by("state", latest).alias("state"), F.max_by("ok", latest).alias("ok"))
