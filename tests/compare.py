"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["log_records", "behavior_lines", "config_messages", "metric_messages", "text_lines"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, json_cols: bool):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, False)) for k, x in v.items()))
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str], json_columns=()) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False):
        out[tuple(_norm(v if not (isinstance(v, float) and pd.isna(v)) else None, c in json_columns)
                  for v, c in zip(rec, columns))] += 1
    return out


def to_pandas(sdf) -> pd.DataFrame:
    pdf = sdf.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].astype("datetime64[us]")
    return pdf


def assert_same(spark_df, duck_df: pd.DataFrame, json_columns=(), columns=None):
    cols = columns or list(spark_df.columns)
    left = rows(to_pandas(spark_df), cols, json_columns)
    right = rows(duck_df, cols, json_columns)
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"spark-only {sum(only_left.values())}: {list(only_left)[:3]}\n"
        f"duckdb-only {sum(only_right.values())}: {list(only_right)[:3]}")
