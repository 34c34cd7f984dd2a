"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["meter_readings", "weather_raw", "weather_pages", "households", "hourly_features"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None) if not hasattr(v, "hour") else \
                pd.Timestamp(v).tz_localize(None).to_pydatetime() if getattr(v, "tzinfo", None) else v
        except Exception:
            return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.10g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(df_pd: pd.DataFrame, columns: list[str]):
    return [tuple(_norm(v) for v in r) for r in df_pd[columns].astype(object).itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    """Same columns and the same multiset of rows (floats to 1e-9 relative)."""
    from pyspark.sql import types as T

    expected = duckdb_result(sql, data_dir)
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for f in spark_df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            # instants come back as wall-clock times of the session zone
            got[f.name] = pd.to_datetime(got[f.name]).dt.tz_localize(zone).dt.tz_convert("UTC").dt.tz_localize(None)
    assert set(expected.columns) == set(cols), (sorted(expected.columns), sorted(cols))
    e_rows = sorted(rows_of(expected, cols), key=_key)
    g_rows = sorted(rows_of(got, cols), key=_key)
    assert len(e_rows) == len(g_rows), f"row count {len(g_rows)} != expected {len(e_rows)}"
    bad = [(g, e) for g, e in zip(g_rows, e_rows) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"


def assert_frames_equal(got, expected) -> None:
    """Two Spark DataFrames hold the same columns and multiset of rows (floats to 1e-9)."""
    cols = sorted(got.columns)
    assert sorted(expected.columns) == cols, (sorted(got.columns), sorted(expected.columns))
    g_rows = sorted(rows_of(got.select(*cols).toPandas(), cols), key=_key)
    e_rows = sorted(rows_of(expected.select(*cols).toPandas(), cols), key=_key)
    assert len(g_rows) == len(e_rows), f"row count {len(g_rows)} != expected {len(e_rows)}"
    bad = [(g, e) for g, e in zip(g_rows, e_rows) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"
