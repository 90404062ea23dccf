"""Runs of consecutive qualifying frames: episodes and sustained alerts.

A run is a maximal stretch of consecutive rows (in a subject's order) that
meet a condition.  With ``n`` the row number in the subject's order and
``m`` the row number among the qualifying rows only, ``n - m`` is constant
along a run, so runs become ordinary groups — the classic gaps-and-islands
form, two window passes and one aggregate, with no row-by-row state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import cut_lineage
from .ordering import chunked_row_number


def label_runs(rows: DataFrame, key: list[str], order: list[str], cond: Column,
               chunk: int = 1) -> DataFrame:
    """Keep the rows meeting ``cond`` and add ``run_id`` (constant within each run).

    ``rows`` must already hold only the rows that take part in the order
    (skipped rows neither break nor extend a run).  The first ``chunk``
    columns of ``order`` split a key's rows into ordered chunks that are
    numbered in parallel (see ``chunked_row_number``), so a key with a large
    share of the rows is not one task.
    """
    head, tail = list(order[:chunk]), list(order[chunk:])
    rows = cut_lineage(rows)
    numbered = chunked_row_number(rows, key, head, tail, "_n").withColumn(
        "_hit", F.coalesce(cond, F.lit(False))
    )
    hits = numbered.where("_hit").drop("_hit")
    return chunked_row_number(hits, key, head, tail, "_m").withColumn(
        "run_id", F.col("_n") - F.col("_m")
    ).drop("_n", "_m")

