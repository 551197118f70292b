"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ["tracking_samples", "feed_records", "match_properties", "match_log", "roster_log",
          "archive_files"]


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _micros(series: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(series):
        s = series
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        out = s.astype("datetime64[us]").astype("int64")
        return out.where(series.notna(), None)
    return series


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].copy()
    for c in columns:
        pdf[c] = _micros(pdf[c])
    out = [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df: DataFrame, duck: pd.DataFrame) -> None:
    columns = spark_df.columns
    assert sorted(map(str.lower, duck.columns)) == sorted(map(str.lower, columns)), (duck.columns, columns)
    duck = duck.rename(columns={c: next(s for s in columns if s.lower() == c.lower()) for c in duck.columns})
    got, want = rows(spark_rows(spark_df), columns), rows(duck, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
