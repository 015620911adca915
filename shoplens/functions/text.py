"""Text expressions: collation-aware grouping keys and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop database compares user text ignoring case, accents (composed or
# decomposed) and trailing spaces.  Spark's ICU collation with the same three
# properties reproduces that comparison natively.
SHOP_COLLATION = "UNICODE_CI_AI_RTRIM"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(text: Column | str) -> Column:
    """The value under the shop collation: equal spellings compare equal.

    Group, join or count distinct on this column; show `F.min` of the
    original column to name a group by its smallest spelling (byte order of
    UTF-8 is code point order).
    """
    return F.collate(_c(text), SHOP_COLLATION)


def search_term(brand: Column | str = "brand", name: Column | str = "name") -> Column:
    """Brand, one space, name, with the whole trimmed; the name alone without a brand.

    Trimming follows Python's `str.strip()`: any leading or trailing white
    space, no-break and other Unicode spaces included.
    """
    joined = F.concat_ws(" ", _c(brand), _c(name))
    return F.regexp_replace(joined, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
