"""Sales business rules: order filters and order line metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.numbers import total
from tillwise.schemas import MONEY_TOTAL

APPROVED = "Approved"
CANCELLED = "Cancelled"


def is_approved() -> Column:
    return F.col("status") == APPROVED


def is_dated() -> Column:
    return F.col("order_date").isNotNull()


def is_approved_online() -> Column:
    return is_approved() & F.col("is_online")


def revenue(quantity_col: str = "quantity") -> Column:
    """Compute revenue at list price, since order lines have no price of their own."""
    return F.col(quantity_col) * F.col("list_price")


def margin(quantity_col: str = "quantity") -> Column:
    """Compute the margin as quantity times the difference between list price and standard cost."""
    return F.col(quantity_col) * (F.col("list_price") - F.col("standard_cost"))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, with enough precision to avoid overflow."""
    return total(amount).cast(MONEY_TOTAL)
