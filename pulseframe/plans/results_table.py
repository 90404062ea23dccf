"""A stored table of recording results, refreshed recording by recording.

The table is Parquet partitioned by recording day (from the file name).  A
refresh recomputes the recordings present in the input, keeps every other
recording's rows of the touched days, and overwrites only those days
(dynamic partition overwrite).  Rerunning on the same input leaves the table
unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import recording_of
from ..tables import cut_lineage, read_table, work_dir
from . import recordings as R

STORED_COLUMNS = (
    "subject_id", "recording", "frame_no", "status", "hr", "hrv_ms", "stress", "risk",
    "systolic", "diastolic",
)


def recording_day(recording):
    """``yyyymmdd`` from ``<subject>/<yyyymmdd>_<n>.csv``."""
    return F.regexp_extract(F.element_at(F.split(recording, "/"), -1), r"^([^_]*)_", 1)


def refresh(spark: SparkSession, fresh: DataFrame, table: str, uploaded: DataFrame | None = None) -> DataFrame:
    """Replace the stored rows of the uploaded recordings by ``fresh``; return their rows.

    ``uploaded`` names them in ``recording``, by default those in ``fresh``; one
    without a whole frame has no fresh rows, and its stored ones go.
    """
    fresh = fresh.select(*STORED_COLUMNS).withColumn("day", recording_day(F.col("recording")))
    fresh = cut_lineage(fresh)
    uploaded = cut_lineage((fresh if uploaded is None else uploaded).select("recording").distinct()
                           .withColumn("day", recording_day(F.col("recording"))))
    stored = _existing(spark, table)
    if stored is not None:
        # A day whose last recording goes is still written, with a row that names none.
        emptied = uploaded.join(fresh, "recording", "left_anti").select("day").distinct()
        days = uploaded.select("day").distinct()
        keep = (
            stored.join(days, "day", "left_semi")
            .join(uploaded.select("recording"), "recording", "left_anti")
            .select(*STORED_COLUMNS, "day")
        )
        merged = cut_lineage(keep.unionByName(fresh).unionByName(emptied, allowMissingColumns=True))
    else:
        merged = fresh
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    return spark.read.parquet(table).join(uploaded.select("recording"), "recording", "left_semi").select(*STORED_COLUMNS)


def _existing(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored table, or None before its first write (any file system)."""
    try:
        return spark.read.parquet(table).where("recording is not null")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def refresh_recording_results(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rebuild the stored results of the recordings in the input uploads."""
    table = table or work_dir(spark, "recording-results")
    uploaded = read_table(spark, data_dir, "ecg_lines", "file_name").select(
        recording_of(F.col("file_name")).alias("recording"))
    return refresh(spark, R.recording_results(spark, data_dir), table, uploaded)
