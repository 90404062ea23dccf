"""Health events that users define as conditions on the measures of each frame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import cut_lineage
from .ordering import chunked_row_number

MEASURES = ("hr", "hrv_ms", "stress", "risk", "systolic", "diastolic")
COMPARISONS = {"<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__}


class Event(NamedTuple):
    """All ``conditions`` (measure, comparison, number) hold in ``min_frames`` frames in a row."""

    name: str
    conditions: Sequence[tuple[str, str, float]]
    min_frames: int = 1


def check_events(events: Sequence[Event]) -> None:
    """Raise ``ValueError`` for definitions that cannot be meant."""
    names = [event.name for event in events]
    for event in events:
        if names.count(event.name) > 1:
            raise ValueError(f"event {event.name!r} is defined more than once")
        if not event.conditions:
            raise ValueError(f"event {event.name!r} has no condition")
        if event.min_frames < 1:
            raise ValueError(f"event {event.name!r} needs at least one frame, not {event.min_frames}")
        for measure, comparison, _ in event.conditions:
            if measure not in MEASURES:
                raise ValueError(f"event {event.name!r}: unknown measure {measure!r}; known are {', '.join(MEASURES)}")
            if comparison not in COMPARISONS:
                raise ValueError(f"event {event.name!r}: unknown comparison {comparison!r}")


def _holds(event: Event) -> Column:
    tests = [COMPARISONS[comparison](F.col(measure), F.lit(float(number)))
             for measure, comparison, number in event.conditions]
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def find_events(frames: DataFrame, events: Sequence[Event], chunk: list[str], within: list[str]) -> DataFrame:
    """``event, subject_key, first, last, frames`` for every longest run of matching frames.

    ``frames`` are a sender's usable frames, ordered by the ``chunk`` columns, then
    ``within``; ``first`` and ``last`` are a run's end frames with ``partition,
    offset, timestamp``.  All definitions are tested in one pass, and only
    frames that match one go further.
    """
    check_events(events)
    if not events:
        return frames.select(F.lit("").alias("event"), "subject_key", F.struct("partition", "offset", "timestamp").alias(
            "first"), F.struct("partition", "offset", "timestamp").alias("last"), F.lit(0).cast("long").alias("frames")).limit(0)
    numbered = chunked_row_number(cut_lineage(frames), ["subject_key"], chunk, within, "n")
    matching = F.array_compact(F.array(*[F.when(_holds(event), F.lit(event.name)) for event in events]))
    hits = cut_lineage(numbered.withColumn("event", F.explode(matching)))
    runs = chunked_row_number(hits, ["event", "subject_key"], chunk, within, "m")
    place = F.struct("partition", "offset", "timestamp")
    found = runs.groupBy("event", "subject_key", (F.col("n") - F.col("m")).alias("run")).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("frames"))
    long_enough = reduce(Column.__or__, [
        (F.col("event") == event.name) & (F.col("frames") >= event.min_frames) for event in events])
    return found.where(long_enough).drop("run")
