"""Quintile rules on an exact 1-based rank.

Both take `rank` (1..n, ascending by value then customer id) and `n`, and
return a bucket 1-5 as integer arithmetic, so they run inside generated code
once the rank is known.

* `quantile_cut` cuts the rank range [1, n] into five equal-width intervals,
  the rule of a quantile cut applied to ranks: bucket
  max(1, (5(r-1) + n - 2) div (n-1)) for n >= 2, and 1 for a single buyer.
* `equal_tile` deals ranks into five tiles whose sizes differ by at most one,
  larger tiles first, which is SQL's NTILE(5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 5


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    """Floor division of longs for b > 0, exact at any size."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def quantile_cut(rank: Column | str, n: Column | str) -> Column:
    r, cnt = _c(rank).cast("long"), _c(n).cast("long")
    cut = F.greatest(F.lit(1).cast("long"), _idiv(BUCKETS * (r - 1) + cnt - 2, cnt - 1))
    return F.when(cnt <= 1, F.lit(1)).otherwise(cut).cast("int")


def equal_tile(rank: Column | str, n: Column | str) -> Column:
    r, cnt = _c(rank).cast("long"), _c(n).cast("long")
    q = _idiv(cnt, F.lit(BUCKETS).cast("long"))
    m = cnt - q * BUCKETS
    b = m * (q + 1)
    big = _idiv(r - 1, q + 1) + 1
    small = m + _idiv(r - 1 - b, q) + 1
    return F.when(r <= b, big).otherwise(small).cast("int")
