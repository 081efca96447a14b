"""Helpers to compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

from civicspark.plans import comment_jobs, context_jobs, model_jobs, outlier_jobs, prepare, quality_jobs, survey_jobs
from civicspark.plans.oracles import oracle_queries
from civicspark.sources import ingest
from civicspark.streaming import jobs as stream_jobs

SOURCE_TABLES = ("survey_responses", "crime_reports", "crash_reports", "traffic_counts", "count_locations")
_MODULES = (ingest, comment_jobs, context_jobs, outlier_jobs, prepare, quality_jobs, survey_jobs, model_jobs, stream_jobs)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def reference(root: str, name: str) -> pd.DataFrame:
    return duck(root).execute(oracle_queries()[name]).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df: pd.DataFrame, ref_df: pd.DataFrame) -> str | None:
    """None when equal (order-insensitive, doubles to 6 places), else a message."""
    cols = list(spark_df.columns)
    if cols != list(ref_df.columns):
        return f"columns differ: {cols} vs {list(ref_df.columns)}"
    if len(spark_df) != len(ref_df):
        return f"row count differs: {len(spark_df)} vs {len(ref_df)}"
    a, b = rows_of(spark_df, cols), rows_of(ref_df, cols)
    for ra, rb in zip(a, b):
        if ra != rb:
            return f"first differing row: {ra} vs {rb}"
    return None
