"""Boolean predicates over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column | None]) -> Column:
    """Combine conditions with AND, skipping optional conditions passed as None."""
    return reduce(
        operator.and_,
        (condition for condition in conditions if condition is not None),
        F.lit(True),
    )


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def is_true(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))
