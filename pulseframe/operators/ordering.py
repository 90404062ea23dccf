"""Row numbers in a per-key order without putting a whole key in one task.

A key's rows are ordered by ``chunk`` columns, then ``within`` columns.  Rows
are numbered inside each (key, chunk) in parallel; a window over one small
row per chunk gives each chunk its starting number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` where null keys match each other."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def chunked_row_number(df: DataFrame, key: list[str], chunk: list[str], within: list[str],
                       name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its key's (chunk, within) order."""
    kc = [*key, *chunk]
    counts = df.groupBy(*kc).agg(F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(*key).orderBy(*chunk)
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0))
    ).drop("_n")
    local = F.row_number().over(Window.partitionBy(*kc).orderBy(*within))
    numbered = join_null_safe(df, starts, kc)
    return numbered.withColumn(name, F.col("_start") + local).drop("_start")
