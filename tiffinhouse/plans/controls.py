"""Control totals for warehouse tables."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE, total
from tiffinhouse.functions.times import month_start
from tiffinhouse.model.marts import build_payables
from tiffinhouse.model.tables import MART_TABLES
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.table import Snapshot
from tiffinhouse.storage.warehouse import Warehouse


def get_table_totals(
    warehouse: Warehouse,
    specs: Iterable[TableSpec],
    get_extra_columns: Callable[[Snapshot], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per table with `table_name`, `stored_rows` and the `get_extra_columns` output.

    Each load records its row counts and sums at write time, so no table scan is needed.
    """

    def build_row(snapshot: Snapshot) -> Column:
        columns = {
            "table_name": F.lit(snapshot.spec.name),
            "stored_rows": count(snapshot.accepted_count),
        }
        return F.struct(
            *(
                value.alias(name)
                for name, value in (columns | get_extra_columns(snapshot)).items()
            )
        )

    rows = [build_row(warehouse.table(spec).snapshot()) for spec in specs]
    return warehouse.spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def get_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return row, payee and order counts and total amounts per mart and month."""
    payables = build_payables(*map(warehouse.read, MART_TABLES))
    amount_columns = ("orders_total_sum", "order_processing_fee", "reward_sum")
    return payables.groupBy(
        "mart", month_start("period_start").alias("month_start")
    ).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("payee_key").alias("payees"),
        F.sum("orders_count").alias("orders_count"),
        *(total(name).alias(name) for name in amount_columns),
    )


def control_sum(snapshot: Snapshot, column: str | None) -> Column:
    """Return a column's control total as a literal, or null if the table does not track one."""
    return F.lit(
        snapshot.control_sum(column) if column in snapshot.spec.summed else None
    ).cast(MONEY_TOTAL_TYPE)


def count(value: int | None) -> Column:
    return F.lit(value).cast("bigint")
