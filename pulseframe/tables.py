"""Reading the input tables and finding the shared work folder.

Input tables are Parquet, one folder (or file) per table under a data
directory.  Reads select only the columns a job needs so that Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one input table; when columns are given only those are scanned."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared checkpoint directory.

    Streaming checkpoints, sinks and lineage cuts go here, never to a
    machine-local temporary folder.  The location comes from the session
    setting ``spark.checkpoint.dir``, which the deployment provides.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share before running streaming or checkpointed jobs"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder is shared by all of its executor threads.
        base = tempfile.mkdtemp(prefix="pulseframe-")
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base, "pulseframe", f"{purpose}-{uuid.uuid4().hex[:12]}")


# Folders of the tables that cut_lineage wrote inside the innermost ``passing_tables``.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``cut_lineage`` writes inside, once the block ends.

    For results that must leave nothing else behind: store them inside the block.
    """
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, files: int | None = None) -> DataFrame:
    """Write ``df`` to a table in the shared checkpoint folder and continue from it.

    Used where a plan is consumed several times: the upstream work runs once
    (a reliable RDD checkpoint would compute it a second time to save it),
    and a lost executor recomputes from the written table rather than from
    the raw scan.  A small table after a wide shuffle is better dealt to a few
    ``files``: creating one file per shuffle partition takes longer than its rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, "lineage")
    if files:
        df = df.repartition(files)
    if _passing:
        _passing[-1].append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def persist(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared work area; read it back.

    Jobs whose output is a stored table use this: the returned DataFrame is
    the table as written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
