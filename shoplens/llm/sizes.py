"""Broadcasting a derived table only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.checkpoints import materialize

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute `df` once; mark it for broadcast if it has at most `max_rows` rows.

    Beyond that it joins by shuffle, where adaptive execution splits hot keys.
    Rows must be short (a key and a few numbers).
    """
    fixed = materialize(df)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed
