"""Loads from the dimensional model into the two finance marts.

Neither mart is additive: one updated rating can reprice a courier's entire month. Each run
therefore finds the restaurant-days and courier-months affected by changes and fully recomputes them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import month_start
from tiffinhouse.model import marts
from tiffinhouse.model.tables import (
    COURIER_LEDGER,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FCT_DELIVERIES,
    FCT_PRODUCT_SALES,
    SETTLEMENT_REPORT,
)
from tiffinhouse.model.views import Model
from tiffinhouse.operators.constraints import explode_errors, raise_on_violations
from tiffinhouse.plans.increment import Increment, TableLoad
from tiffinhouse.runtime.scratch import materialize, temporary_path
from tiffinhouse.storage.scope import everything
from tiffinhouse.storage.warehouse import Warehouse


def load_settlement(run: Increment) -> None:
    if run.in_bulk:
        orders, sales, day_filter = (
            run.read(DM_ORDERS),
            run.read(FCT_PRODUCT_SALES),
            everything,
        )
    else:
        changed_days = run.keys(
            _find_changed_restaurant_days(run), *marts.RESTAURANT_DAY_KEY
        )
        day_filter = changed_days.matching(*marts.RESTAURANT_DAY_KEY)
        in_range = changed_days.during("order_ts", "settlement_date", days=1)
        affected_orders = run.read(
            DM_ORDERS,
            lambda df: day_filter(marts.with_settlement_date(df.where(in_range))),
        )
        scope = run.scope(affected_orders, "id")
        orders = scope.rows
        sales = run.read(FCT_PRODUCT_SALES, scope.matching(order_id="id"))
    settlement = marts.build_daily_settlement(
        sales, orders, run.read(DM_RESTAURANTS), run.tariff
    )
    run.target.replace(settlement, day_filter)


def load_ledger(run: Increment) -> None:
    if run.in_bulk:
        deliveries, month_filter = run.read(FCT_DELIVERIES), everything
    else:
        changed = run.changes(FCT_DELIVERIES).touched().where(all_not_null("order_ts"))
        changed = changed.withColumn("month_start", month_start("order_ts"))
        changed_months = run.keys([changed], "courier_key", "month_start")
        deliveries = run.read_months(
            FCT_DELIVERIES, "order_ts", changed_months, "courier_key"
        )
        month_filter = changed_months.matching("courier_key", "month_start")
    run.target.replace(
        marts.courier_months(deliveries, run.read(DM_COURIERS), run.tariff),
        within=lambda df: month_filter(
            df.withColumn("month_start", marts.ledger_month_start())
        ),
    )


def write_ledger_strict(warehouse: Warehouse, courier_months: DataFrame) -> None:
    """Upsert all rows, or write none and raise `ConstraintViolation` if any fails a ledger rule."""
    with temporary_path(warehouse.spark, COURIER_LEDGER.name) as path:
        updates = materialize(courier_months, path)
        raise_on_violations(COURIER_LEDGER.name, explode_errors(updates))
        warehouse.table(COURIER_LEDGER).upsert(updates)


def rebuild_settlement_month(warehouse: Warehouse, model: Model, month: date) -> None:
    """Overwrite only the settlement rows in the calendar month containing `month`."""
    first_day = F.lit(month.replace(day=1))
    in_month = F.col("settlement_date").between(first_day, F.last_day(first_day))
    orders = marts.with_settlement_date(model.orders).where(in_month)
    settlement = marts.build_daily_settlement(
        model.booked_lines, orders, model.restaurants, model.tariff
    )
    warehouse.table(SETTLEMENT_REPORT).replace(
        settlement, within=lambda df: df.where(in_month)
    )


def _find_changed_restaurant_days(run: Increment) -> list[DataFrame]:
    """Return the restaurant-days of changed orders (old and new) and of orders with changed facts."""
    changed_sales = run.keys([run.changes(FCT_PRODUCT_SALES).touched()], "order_id")
    order_dfs = run.changes(DM_ORDERS).touched(), run.read(
        DM_ORDERS, changed_sales.matching(id="order_id")
    )
    return [marts.with_settlement_date(df) for df in order_dfs]


LOADS = (
    TableLoad(
        SETTLEMENT_REPORT,
        (FCT_PRODUCT_SALES, DM_ORDERS, DM_RESTAURANTS),
        load_settlement,
        priced=True,
    ),
    TableLoad(COURIER_LEDGER, (FCT_DELIVERIES, DM_COURIERS), load_ledger, priced=True),
)
