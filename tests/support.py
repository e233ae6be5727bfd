"""Helpers shared by the tests: small landed tables and result comparison."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd

from ledgerflow.sources.landed import ID_COLUMNS, landed_schema

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
LANDED = list(ID_COLUMNS)


def at(seconds: float) -> datetime:
    """An instant some seconds after the start of March 2026 (UTC)."""
    return T0 + timedelta(seconds=seconds)


def landed(spark, table: str, rows: list[tuple]):
    """A landed table from (id, ts, key, value) tuples."""
    return spark.createDataFrame(rows, landed_schema(table))


def write_landed(spark, folder: str, table: str, rows: list[tuple]) -> str:
    """Write rows as ``folder/<table>.parquet`` and return the folder."""
    landed(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as sortable strings: UTC instants, hex bytes, integral floats as ints."""
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
            continue

        def cell(v):
            if v is None or v is pd.NA or (isinstance(v, float) and v != v):
                return "None"
            if isinstance(v, (bytes, bytearray)):
                return v.hex()
            if isinstance(v, float) and v.is_integer():
                return str(int(v))
            return str(v)
        df[c] = df[c].astype(object).map(cell)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL over the tables of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for file in sorted(os.listdir(data_dir)):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM '{os.path.join(data_dir, file)}'")
    return con.execute(sql).df()


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    a, b = normalized(got), normalized(expected)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b), (len(a), len(b))
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
    assert a.equals(b)


def stage_slices(data_dir: str, table: str, folder: str, cuts: list[datetime],
                 redeliver: int = 0) -> list[str]:
    """Cut a landed table at the given instants into ordered slice files.

    Returns one Parquet path per slice, in arrival order; nothing is written
    yet. With ``redeliver``, the first rows of the first slice are repeated
    at the end of the last one, as a log would redeliver them.
    """
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    data = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    bounds = [None, *cuts, None]
    slices = []
    for lo, hi in zip(bounds, bounds[1:]):
        mask = pc.and_(pc.greater_equal(data["ts"], lo) if lo else pc.is_valid(data["ts"]),
                       pc.less(data["ts"], hi) if hi else pc.is_valid(data["ts"]))
        slices.append(data.filter(mask))
    if redeliver:
        import pyarrow as pa
        slices[-1] = pa.concat_tables([slices[-1], slices[0].slice(0, redeliver)])
    paths = []
    for i, part in enumerate(slices):
        path = os.path.join(folder, f"slice-{i:03d}.parquet")
        paths.append((path, part))
    return paths


def publish(staged, start: int, stop: int) -> None:
    """Write staged slices [start, stop) with increasing modification times."""
    import time

    import pyarrow.parquet as pq
    base = time.time()
    for offset, (path, part) in enumerate(staged[start:stop]):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part, path)
        stamp = base + offset
        os.utime(path, (stamp, stamp))
