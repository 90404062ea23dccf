"""Heart-rate variability by frequency.

Heartbeats come at uneven times, so the power at a frequency is found by least
squares: how much of the variance a sine wave of that frequency, with the best
height and phase, takes away.  That needs only sums over the beats, which add up
over frames and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MS_PER_SAMPLE, SAMPLE_RATE
from .message_results import analysed_ecg, messages

# In steps of 0.005 Hz: low frequencies from 0.04 to 0.145 Hz, high ones from 0.15 to 0.4 Hz.
STEPS_PER_HZ = 200
LOW, HIGH = (8, 29), (30, 80)
MIN_VALUES = 20


def hrv_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low- and high-frequency power of every sender's RR intervals, per five minutes."""
    return frequency_bands(analysed_ecg(messages(spark, data_dir)).where("status = 'ok'"))


def frequency_bands(frames: DataFrame) -> DataFrame:
    """``rr_count``, ``lf_power``, ``hf_power`` and ``lf_hf`` per ``subject_key`` and ``window_start``.

    ``frames`` are usable frames with ``timestamp``, ``r_peaks`` and ``rr``.  An
    interval counts at the moment of its later beat.  Power is null below
    ``MIN_VALUES`` intervals, and 0 if all are equal.
    """
    start = F.window("timestamp", "5 minutes")["start"]
    key = ["subject_key", "window_start"]
    since = (F.unix_micros("timestamp") - F.unix_micros("window_start")) / F.lit(1e6)
    values = frames.withColumn("window_start", start).select(
        *key, since.alias("since"), F.inline(F.arrays_zip(F.slice("r_peaks", 2, 1 << 20).alias("peak"), F.col("rr").alias("gap")))
    ).select(*key, (F.col("since") + F.col("peak") / SAMPLE_RATE).alias("t"), (F.col("gap") * MS_PER_SAMPLE).alias("x"))
    waves = values.select(*key, "t", "x", F.explode(F.sequence(F.lit(LOW[0]), F.lit(HIGH[1]))).alias("step"))
    angle = 2 * F.pi() * F.col("step") / STEPS_PER_HZ * F.col("t")
    waves = waves.select(*key, "step", "x", F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    x, c, s = F.col("x"), F.col("c"), F.col("s")
    sums = waves.groupBy(*key, "step").agg(
        F.count("x").alias("n"), F.sum(x).alias("x"), (F.min(x) == F.max(x)).alias("equal"),
        F.sum(c).alias("c"), F.sum(s).alias("s"), F.sum(c * c).alias("cc"), F.sum(s * s).alias("ss"),
        F.sum(c * s).alias("cs"), F.sum(x * c).alias("xc"), F.sum(x * s).alias("xs"))
    low = F.col("step") <= LOW[1]
    bands = sums.withColumn("power", _power()).groupBy(*key).agg(
        F.first("n").alias("rr_count"), F.sum(F.when(low, F.col("power"))).alias("lf"),
        F.sum(F.when(~low, F.col("power"))).alias("hf"))
    enough = F.col("rr_count") >= MIN_VALUES
    return bands.select(
        *key, "rr_count", F.when(enough, F.col("lf")).alias("lf_power"), F.when(enough, F.col("hf")).alias("hf_power"),
        F.when(enough & (F.col("hf") != 0), F.col("lf") / F.col("hf")).alias("lf_hf"))


def _power() -> Column:
    """The drop in mean square at one frequency, from sums over values and waves."""
    n, cc, ss, cs = (F.col(name) for name in ("n", "cc", "ss", "cs"))
    yc = F.col("xc") - F.col("x") / n * F.col("c")  # sums with the values' mean taken off
    ys = F.col("xs") - F.col("x") / n * F.col("s")
    det = cc * ss - cs * cs
    both = (yc * yc * ss - 2 * yc * ys * cs + ys * ys * cc) / det
    # Where sine and cosine are in step at all beats, they are one wave.
    one = (yc * yc + ys * ys) / (cc + ss)
    return F.when(F.col("equal"), F.lit(0.0)).otherwise(F.when(det > 1e-9 * n * n, both).otherwise(one) / n)
