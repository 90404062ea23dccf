"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark rows."""

import datetime
import math
import os

import duckdb

TABLES = ("ecg_lines", "abp_lines", "vital_messages", "subjects", "frame_labels", "segments")


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, data_dir, sql):
    cols, expected = duck_rows(data_dir, sql)
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(norm(v) for v in r) for r in expected]
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
