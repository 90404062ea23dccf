"""Stretches of uploaded recordings: gaps in the ECG, and the pressure of every heartbeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ABP_FRAME_LEN, ABP_REPEAT, FRAME_LEN, MS_PER_SAMPLE
from ..functions.parsing import recording_of
from ..sources.abp_csv import pressure_lines
from ..sources.ecg_csv import parse_ecg_lines
from . import recordings as R

MIN_FLAT = 100
# Samples of a recording that one sort handles; long recordings are cut into such blocks.
BLOCK = 1 << 15
# Rows that one task sorts, about: blocks are dealt to as many tasks as that takes.
TASK_ROWS = 1 << 18


def recording_gaps(spark: SparkSession, data_dir: str, min_flat: int = MIN_FLAT) -> DataFrame:
    """Missing and flat (lead-off) stretches of every ECG upload and their share of it."""
    return gaps(parse_ecg_lines(R.ecg_lines(spark, data_dir)), min_flat)


def gaps(samples: DataFrame, min_flat: int = MIN_FLAT) -> DataFrame:
    """Stretches without a value, and of at least ``min_flat`` equal values.

    ``samples(subject_id, file_name, sample_no, value)`` may repeat rows.  Runs
    of equal values are found per block of a recording.  Only those that are long,
    missing, beside a hole or at a block's edge go on to the window over the whole
    recording that joins runs across blocks and fills in positions without a row.
    """
    file, block = ["subject_id", "file_name"], F.floor(F.col("sample_no") / BLOCK)
    rows = samples.select(*file, block.alias("block"), "sample_no", (F.col("value") + 0.0).alias("value"))
    rows = rows.repartition(max(1, -(-samples.count() // TASK_ROWS)), *file, "block")
    in_block = Window.partitionBy(*file, "block").orderBy("sample_no")
    before = F.lag("sample_no").over(in_block)
    goes_on = (F.col("sample_no") - before <= 1) & F.lag("value").over(in_block).eqNullSafe(F.col("value"))
    runs = (rows.withColumn("new", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(in_block))
            .groupBy(*file, "block", "run")
            .agg(F.min("sample_no").alias("start"), (F.max("sample_no") + 1).alias("end"),
                 F.first("value").alias("value")))
    by_run = Window.partitionBy(*file, "block").orderBy("run")
    # A hole may lie before a run that opens and after one that closes.
    opens = F.coalesce(F.lag("end").over(by_run) != F.col("start"), F.lit(True))
    closes = F.coalesce(F.lead("start").over(by_run) != F.col("end"), F.lit(True))
    runs = (runs.withColumn("opens", opens).withColumn("closes", closes)
            .where(F.col("opens") | F.col("closes") | F.col("value").isNull()
                   | (F.col("end") - F.col("start") >= min_flat)))

    in_file = Window.partitionBy(*file).orderBy("start")
    hole = F.when(F.col("opens") & (F.col("last_end") < F.col("start")),
                  F.struct(F.col("last_end").alias("start"), F.col("start").alias("end"),
                           F.lit(None).cast("double").alias("value")))
    pieces = (runs.withColumn("last_end", F.coalesce(F.lag("end").over(in_file), F.lit(0).cast("bigint")))
              .select(*file, F.inline(F.array_compact(F.array(hole, F.struct("start", "end", "value"))))))
    joined = ((F.lag("end").over(in_file) == F.col("start"))
              & F.lag("value").over(in_file).eqNullSafe(F.col("value")))
    stretches = (pieces.withColumn("new", F.when(joined, 0).otherwise(1))
                 .withColumn("run", F.sum("new").over(in_file))
                 .groupBy(*file, "run")
                 .agg(F.min("start").alias("start_sample"), F.max("end").alias("end_sample"),
                      F.first("value").alias("value")))
    whole = Window.partitionBy(*file)
    n = F.col("end_sample") - F.col("start_sample")
    counted = F.col("value").isNull() | (n >= min_flat)
    return (stretches.withColumn("length", F.max("end_sample").over(whole)).where(counted)
            .withColumn("share", n / F.col("length"))
            .withColumn("total_share", F.sum(n).over(whole) / F.col("length"))
            .select("subject_id", recording_of(F.col("file_name")).alias("recording"),
                    F.when(F.col("value").isNull(), "missing").otherwise("flat").alias("kind"),
                    "start_sample", "end_sample", "share", "total_share"))


def beat_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure between each heartbeat and the next, and the delay from R peak to pressure peak."""
    frames = R.frame_analysis(R.ecg_lines(spark, data_dir)).where(F.col("status") == "ok")
    return pressure_per_beat(frames, R.abp_lines(spark, data_dir))


def pressure_per_beat(frames: DataFrame, abp: DataFrame) -> DataFrame:
    """Pressure of every interval between beats of usable ``frames(recording, frame_no, r_peaks)``.

    Beats and pressure meet frame by frame.  A frame learns its neighbours' nearest
    beats, and an interval across a boundary is merged from its two parts.
    """
    beats = F.transform("r_peaks", lambda r: F.col("frame_no") * FRAME_LEN + r)
    none = F.lit(None).cast("bigint")

    def told(shift: int, own: Column, last: Column, first: Column) -> Column:
        return F.struct((F.col("frame_no") + shift).alias("frame_no"), own.alias("own"),
                        last.alias("last"), first.alias("first"))

    notes = frames.withColumn("beats", beats).select("subject_id", "recording", F.inline(F.array(
        told(0, F.col("beats"), none, none),
        told(1, F.lit(None).cast("array<bigint>"), F.element_at("beats", -1), none),
        told(-1, F.lit(None).cast("array<bigint>"), none, F.element_at("beats", 1)))))
    known = notes.groupBy("subject_id", "recording", "frame_no").agg(
        F.first("own", ignorenulls=True).alias("own"), F.max("last").alias("last"), F.max("first").alias("first"))
    chain = known.where("own is not null").select("subject_id", "recording", "frame_no", F.array_compact(
        F.concat(F.array("last"), F.col("own"), F.array("first"))).alias("chain"))

    chunks = pressure_lines(abp).where(F.size("values") > 0).select("recording", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.floor((F.size("values") - 1) / ABP_FRAME_LEN).cast("int")),
        lambda f: F.slice("values", f * ABP_FRAME_LEN + 1, ABP_FRAME_LEN))).alias("frame_no", "values"))
    chunks = chunks.withColumn("frame_no", F.col("frame_no").cast("bigint")).dropDuplicates(["recording", "frame_no"])

    def part(start: Column, end: Column) -> Column:
        """The frame's pressure samples within an interval; sample k lies at ECG position 4k."""
        first = F.col("frame_no") * ABP_FRAME_LEN
        low = F.greatest(F.ceil(start / ABP_REPEAT), first)
        high = F.least(F.ceil(end / ABP_REPEAT), first + ABP_FRAME_LEN)
        values = F.slice("values", (low - first + 1).cast("int"), F.greatest(high - low, F.lit(0)).cast("int"))
        return F.struct(start.alias("start_sample"), end.alias("end_sample"), low.alias("lo"), values.alias("part"))

    starts = F.slice("chain", F.lit(1), F.size("chain") - 1)
    parts = (chain.join(chunks, ["recording", "frame_no"])
             .select("subject_id", "recording", F.inline(F.transform(
                 starts, lambda start, i: part(start, F.get("chain", i + 1)))))
             .withColumn("top", F.array_max("part")).where("top is not null"))
    present = F.filter("part", lambda v: v.isNotNull())
    at = ABP_REPEAT * (F.col("lo") + F.array_position("part", F.col("top")) - 1)
    merged = (parts.select("subject_id", "recording", "start_sample", "end_sample", "top", at.alias("at"),
                           F.array_min("part").alias("low"), F.size(present).alias("n"),
                           F.aggregate(present, F.lit(0.0), lambda a, v: a + v).alias("total"))
              .groupBy("subject_id", "recording", "start_sample", "end_sample")
              .agg(F.max(F.struct("top", (-F.col("at")).alias("before"))).alias("peak"),
                   F.min("low").alias("diastolic"), (F.sum("total") / F.sum("n")).alias("mean_pressure")))
    return merged.select(
        "subject_id", "recording", "start_sample", "end_sample", F.col("peak.top").alias("systolic"), "diastolic",
        "mean_pressure", ((-F.col("peak.before") - F.col("start_sample")) * MS_PER_SAMPLE).alias("delay_ms"))
