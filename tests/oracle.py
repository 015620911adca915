"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import pathlib

import duckdb
import pandas as pd

PLANS_DIR = pathlib.Path(__file__).resolve().parents[1] / "shoplens" / "plans"


def reference_sql(name: str, folder: pathlib.Path = PLANS_DIR) -> str:
    return (folder / f"{name}.sql").read_text()


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(pathlib.Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        return value.date() if value.time() == dt.time(0) else value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    """Rows with values normalised for comparison, in a canonical order."""
    rows = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row lists, doubles compared with a relative tolerance of 1e-9."""
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()], columns=df.columns)


def compare(spark_df, sql: str, base_dir: str) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal as multisets)."""
    expected = duckdb_over(base_dir).execute(sql).df()
    got = spark_rows(spark_df)
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    a, b = normalized_rows(got), normalized_rows(expected)
    if same_rows(a, b):
        return problems
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    in_a, in_b = set(a), set(b)
    missing = [r for r in b if r not in in_a]
    extra = [r for r in a if r not in in_b]
    if missing or extra:
        problems.append(f"{len(extra)} rows only in spark, e.g. {extra[:3]}")
        problems.append(f"{len(missing)} rows only in sql, e.g. {missing[:3]}")
    return problems
