"""Exact money arithmetic. Amounts stay decimal, and casts round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(18,2)"


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum `amount` in an aggregation, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def basket_value(items_col: str = "order_items") -> Column:
    """Sum price times quantity over the items that have both, returning 0 if there are none.

    The two fields are read as separate arrays so nested schema pruning skips item ids and names.
    """
    line_totals = F.zip_with(
        f"{items_col}.price",
        f"{items_col}.quantity",
        lambda price, quantity: price * quantity,
    )
    basket_total = F.aggregate(
        line_totals,
        F.lit(0).cast(MONEY_TOTAL_TYPE),
        lambda acc, x: (acc + coalesce_zero(x)).cast(MONEY_TOTAL_TYPE),
    )
    return coalesce_zero(basket_total)
