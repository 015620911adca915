"""Column expressions about orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order statuses the shop's database allows.
STATUSES = ("pending", "shipped", "delivered", "cancelled")
CANCELLED = "cancelled"


def normalized_status(status: Column | str = "status") -> Column:
    """Status trimmed and lower-cased, so 'Delivered ' reads as 'delivered'."""
    col = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(col))


def is_valid_order(status: Column | str = "status") -> Column:
    """An order counts unless it is cancelled; unknown statuses count too.

    A null status is not valid (the comparison is null, which filters out).
    """
    return normalized_status(status) != F.lit(CANCELLED)


def has_known_status(status: Column | str = "status") -> Column:
    return normalized_status(status).isin(*STATUSES)


def line_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity x unit price, exact in decimal."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)
