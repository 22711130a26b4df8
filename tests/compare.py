"""Compare a Spark query with its DuckDB reference SQL over one folder of input tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from ingestkit.sources.tables import INPUT_TABLES


def duck_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return pd.Timestamp(value).tz_localize(None) if getattr(value, "tzinfo", None) else pd.Timestamp(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def compare(spark_df, sql: str, base_dir: str) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in DuckDB's, compared as multisets."""
    columns = spark_df.columns
    left = rows_of(spark_df.toPandas(), columns)
    duck = duck_result(sql, base_dir)
    duck.columns = [c.lower() for c in duck.columns]
    right = rows_of(duck, [c.lower() for c in columns])
    from collections import Counter
    lc, rc = Counter(left), Counter(right)
    return sorted((lc - rc).elements(), key=repr), sorted((rc - lc).elements(), key=repr)
