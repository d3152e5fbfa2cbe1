"""Multi-column predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, the optimiser can use this and push it down."""
    return F.expr(" and ".join(f"`{name}` is not null" for name in columns))


def all_equal_null_safe(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Check that the two columns in each pair are equal or both null."""
    return F.expr(
        " and ".join(f"`{left}` <=> `{right}`" for left, right in column_pairs)
    )
