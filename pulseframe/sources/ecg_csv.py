"""ECG uploads: CSV files with two header lines and one sample per line.

The line table (``subject_id, file_name, line_no, line``) is the landing
format of uploads: one row per text line, numbered from 1 within its file.
``lines_from_text_files`` builds it from raw files; the parsers below work on
it and never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_decimal, second_field

HEADER_LINES = 2

LINE_COLUMNS = ("subject_id", "file_name", "line_no", "line")


def lines_from_text_files(spark: SparkSession, root: str, folder: str = "ecg") -> DataFrame:
    """Load raw upload files ``<root>/<folder>/<subject_id>/<name>.csv`` as a line table.

    Each file is read whole (uploads are a few megabytes) so that its line
    numbers are exact; files are still spread over tasks.  A trailing carriage
    return stays part of its line, as in the landing table.
    """
    files = (
        spark.read.text(f"{root.rstrip('/')}/{folder}/*/*.csv", wholetext=True)
        .select(F.input_file_name().alias("path"), F.col("value").alias("text"))
    )
    rel = F.regexp_extract("path", rf"({folder}/[^/]+/[^/]+)$", 1)
    body = F.regexp_replace("text", r"\n$", "")
    return files.select(
        F.regexp_extract(rel, rf"^{folder}/([^/]+)/", 1).cast("bigint").alias("subject_id"),
        rel.alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select(
        "subject_id", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_ecg_lines(lines: DataFrame) -> DataFrame:
    """One row per sample line, repeated rows kept: the cheap, narrow parse.

    Sample ``i`` (0-based) sits on line ``i + 3``; the two header lines are
    skipped whatever they say.  The value is the second comma-separated field
    as a finite decimal, else null, so a bad reading keeps its position.
    """
    return lines.where(F.col("line_no") > HEADER_LINES).select(
        "subject_id",
        "file_name",
        (F.col("line_no") - (HEADER_LINES + 1)).cast("bigint").alias("sample_no"),
        parse_decimal(second_field(F.col("line"))).alias("value"),
    )


def read_ecg_csv(lines: DataFrame) -> DataFrame:
    """Samples of ECG uploads, one row per distinct (file_name, sample_no).

    Rows loaded twice are exact copies, so any copy may stand for them.  The
    copies are dropped on the raw lines, so the parse runs after the exchange
    at full parallelism.
    """
    distinct = lines.where(F.col("line_no") > HEADER_LINES).dropDuplicates(["file_name", "line_no"])
    return parse_ecg_lines(distinct)
