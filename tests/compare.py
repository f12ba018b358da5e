"""Compare a Spark result with the DuckDB expected-result SQL as a multiset of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("patients", "admissions", "risk_scores", "model_specs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        # pandas turns NULL integers into NaN, so NaN and NULL compare equal.
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.integer | np.bool_):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        norm = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, list | tuple | np.ndarray | dict) and pd.isna(v) and not isinstance(v, float)):
                norm.append(None)
            else:
                norm.append(_norm(pd.Timestamp(v) if hasattr(v, "year") and not isinstance(v, pd.Timestamp) else v))
        out.append(tuple(norm))
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.sql(sql).df()
    return list(pdf.columns), rows_of(pdf)


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(con, sql)
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
