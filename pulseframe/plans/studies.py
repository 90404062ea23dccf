"""Results of uploaded recordings for studies: frame lengths compared, exports without names."""

from __future__ import annotations

import hmac
import secrets
from functools import reduce
from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ABP_REPEAT
from ..operators.framing import join_pieces, with_recording
from ..tables import cut_lineage, passing_tables, persist, read_table
from . import recordings as R

FRAME_LENGTHS = (1500, 2500, 3000, 5000)
MEASURES = ("hr", "hrv_ms", "stress", "risk", "systolic", "diastolic")


def frame_length_comparison(spark: SparkSession, data_dir: str,
                            lengths: tuple[int, ...] = FRAME_LENGTHS) -> DataFrame:
    """Analyse all recordings anew at each frame length (in ECG samples) and summarise them.

    The lines are parsed once, into pieces that fit into every length; the frames of
    each length are joined from them.
    """
    wrong = [w for w in lengths if w <= 0 or w % ABP_REPEAT]
    if wrong or not lengths:
        raise ValueError(f"frame lengths must be positive multiples of {ABP_REPEAT}: {wrong}")
    abp, piece = R.abp_lines(spark, data_dir), gcd(*lengths)
    pieces = cut_lineage(R.file_frames(R.ecg_lines(spark, data_dir), piece))

    def analysis(w: int) -> DataFrame:
        frames = R.analyzed(with_recording(join_pieces(pieces, w // piece)))
        return R.with_pressure_and_history(frames, abp, w)

    return reduce(DataFrame.union, [_summary(analysis(w), w) for w in dict.fromkeys(lengths)])


def _summary(frames: DataFrame, w: int) -> DataFrame:
    ok = F.col("status") == "ok"
    return frames.groupBy(F.lit(w).alias("frame_length"), "subject_id", "recording").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(ok).alias("ok_frames"),
        F.avg(F.when(ok, F.col("hr"))).alias("mean_hr"),
        F.avg(F.when(ok, F.col("hrv_ms"))).alias("mean_hrv_ms"),
        F.max(F.when(ok, F.col("stress"))).alias("max_stress"),
        F.avg(F.when(ok, F.col("risk"))).alias("mean_risk"),
        F.avg("systolic").alias("mean_systolic"),
        F.avg("diastolic").alias("mean_diastolic"),
    )


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a string column, in hex: without the secret nobody can recompute it.

    The secret travels inside the function, so plans and event logs do not show it.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hmac.new(key, v.encode(), "sha256").hexdigest())

    return digest(value)


def study_export(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store every frame's results under a pseudonym per subject and numbered recordings.

    The same ``secret`` gives the same pseudonyms again; without one, each
    export has pseudonyms of its own that match no other export.
    """
    with passing_tables(spark):  # they name subjects and recordings
        results = cut_lineage(R.recording_results(spark, data_dir))
        subjects = read_table(spark, data_dir, "subjects", "subject_id", "birth_year", "sex")
        number = F.row_number().over(Window.partitionBy("subject_id").orderBy("recording"))
        numbers = results.select("subject_id", "recording").distinct().withColumn("recording_no", number)
        people = numbers.join(subjects, "subject_id").select(
            "recording", "recording_no", "sex",
            keyed_hash(F.col("subject_id").cast("string"), secret or secrets.token_hex(32)).alias("pseudonym"),
            (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"))
        export = results.drop("subject_id").join(people, "recording")
        columns = ["pseudonym", "birth_decade", "sex", "recording_no", "frame_no", "status", *MEASURES]
        return persist(export.select(*columns), "study-export")
