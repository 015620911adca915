"""Cutting lineage: computing a derived table once on reliable storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared working folder and read it from there.

    For a derived table that several parts of one job read (a scalar
    subquery and the main query, or several output tables), so the work
    behind it runs once, and a lost executor does not make it run again.
    (`DataFrame.checkpoint` would run it twice: once to compute it and once
    more to write it.)
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
