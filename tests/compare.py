"""Order-insensitive comparison of query results from Spark and DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = [
    "access_log", "beacon_messages", "decoded_events", "code_maps", "institution_dim", "lesson_dim",
    "ip_ranges", "user_ips", "person_profiles", "customer", "events", "lineitem",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        # Sums in another order differ in the last bits; compare 10 significant digits.
        return None if math.isnan(v) else float(f"{float(v):.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, base_dir, sql):
    cols, expected = duckdb_rows(base_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = rows_counter(spark_df.collect())
    want = rows_counter(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
