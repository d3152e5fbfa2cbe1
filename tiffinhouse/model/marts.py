"""Restaurant and courier payout marts. Amounts keep full precision until a single final cast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TYPE
from tiffinhouse.model.tables import COURIER_LEDGER, SETTLEMENT_REPORT
from tiffinhouse.model.tariff import STANDARD_TARIFF, Tariff
from tiffinhouse.operators.constraints import validate_rows
from tiffinhouse.sources.schemas import CLOSED
from tiffinhouse.storage.spec import TableSpec

RESTAURANT_DAY_KEY = list(SETTLEMENT_REPORT.key)
COURIER_MONTH_KEY = list(COURIER_LEDGER.key)
SALES_AMOUNT_COLUMNS = ("total_sum", "bonus_payment", "bonus_grant")

# Validation rules a ledger row must pass before payout, keyed by the column they check.
LEDGER_RULES = {
    "settlement_year": "settlement_year between 2022 and 2499",
    "settlement_month": "settlement_month between 1 and 12",
    "orders_count": "orders_count > 0",
    "orders_total_sum": "orders_total_sum > 0",
    "rate_avg": "rate_avg between 1 and 5",
    "order_processing_fee": "order_processing_fee > 0",
    "courier_order_sum": "courier_order_sum > 0",
    "courier_tips_sum": "courier_tips_sum > 0",
    "courier_reward_sum": "courier_reward_sum > 0",
}


def with_settlement_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("settlement_date", F.col("order_ts").cast("date"))


def with_settlement_month(deliveries: DataFrame) -> DataFrame:
    """Add the settlement year and month, based on when the order was placed."""
    return deliveries.withColumns(
        {"settlement_year": F.year("order_ts"), "settlement_month": F.month("order_ts")}
    )


def ledger_month_start() -> Column:
    """Return the first day of a ledger row's settlement month."""
    return F.make_date("settlement_year", "settlement_month", F.lit(1))


def aggregate_sales_by_order(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Return closed orders that have sales facts, with `SALES_AMOUNT_COLUMNS` summed per order."""
    order_totals = sales.groupBy(F.col("order_id").alias("id")).agg(
        *_sum_columns(*SALES_AMOUNT_COLUMNS)
    )
    return orders.where(F.col("order_status") == CLOSED).join(order_totals, "id")


def build_daily_settlement(
    sales: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Build one settlement row per restaurant and day.

    The payout is revenue minus the platform fee and the amount customers paid in bonus points, so
    it can be negative for a given day.
    """
    daily_totals = (
        with_settlement_date(aggregate_sales_by_order(sales, orders))
        .groupBy(*RESTAURANT_DAY_KEY)
        .agg(F.count("*").alias("orders_count"), *_sum_columns(*SALES_AMOUNT_COLUMNS))
    )
    restaurant_names = restaurants.select(
        F.col("restaurant_id").alias("restaurant_key"), "restaurant_name"
    )
    revenue = F.col("total_sum")
    bonus_payment = F.col("bonus_payment")
    fee = revenue * tariff.fee_share
    return daily_totals.join(restaurant_names, "restaurant_key").select(
        "restaurant_key",
        "restaurant_name",
        "settlement_date",
        "orders_count",
        revenue.cast(MONEY_TYPE).alias("orders_total_sum"),
        bonus_payment.cast(MONEY_TYPE).alias("orders_bonus_payment_sum"),
        F.col("bonus_grant").cast(MONEY_TYPE).alias("orders_bonus_granted_sum"),
        fee.cast(MONEY_TYPE).alias("order_processing_fee"),
        (revenue - fee - bonus_payment).cast(MONEY_TYPE).alias("restaurant_reward_sum"),
    )


def courier_months(
    deliveries: DataFrame, couriers: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each courier's monthly payout, with its `tier` and any `LEDGER_RULES` violations.

    Minimum pay applies per delivery, but the tier depends on the month's average rating. A single
    aggregation therefore sums the pay for every tier, then selects the total for the month's tier.
    """
    delivery_count = F.count("*")
    rating_sum = F.sum("rate")
    revenue, tips = F.sum("sum"), F.sum("tip_sum")
    tier_number = tariff.tier_number(rating_sum, delivery_count)
    order_pay = tariff.for_tier(tier_number, lambda tier: F.sum(tier.pay(F.col("sum"))))
    monthly_totals = (
        with_settlement_month(deliveries)
        .groupBy(*COURIER_MONTH_KEY)
        .agg(
            tier_number.alias("tier"),
            delivery_count.alias("orders_count"),
            revenue.cast(MONEY_TYPE).alias("orders_total_sum"),
            (rating_sum.cast("decimal(20,0)") / delivery_count)
            .cast("decimal(14,1)")
            .alias("rate_avg"),
            (revenue * tariff.fee_share).cast(MONEY_TYPE).alias("order_processing_fee"),
            order_pay.cast(MONEY_TYPE).alias("courier_order_sum"),
            tips.cast(MONEY_TYPE).alias("courier_tips_sum"),
            (order_pay + tips * tariff.tip_share)
            .cast(MONEY_TYPE)
            .alias("courier_reward_sum"),
        )
    )
    courier_names = couriers.select(
        F.col("courier_id").alias("courier_key"), "courier_name"
    )
    return validate_rows(
        monthly_totals.join(courier_names, "courier_key"), LEDGER_RULES
    )


def build_payables(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union both marts into a single table of amounts payable per payee and period."""

    def to_payables(
        spec: TableSpec, df: DataFrame, payee_type: str, period_start: Column
    ) -> DataFrame:
        return df.select(
            F.lit(spec.name).alias("mart"),
            F.col(f"{payee_type}_key").alias("payee_key"),
            period_start.alias("period_start"),
            "orders_count",
            "orders_total_sum",
            "order_processing_fee",
            F.col(f"{payee_type}_reward_sum").alias("reward_sum"),
        )

    restaurant_payables = to_payables(
        SETTLEMENT_REPORT, settlement, "restaurant", F.col("settlement_date")
    )
    return restaurant_payables.union(
        to_payables(COURIER_LEDGER, ledger, "courier", ledger_month_start())
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
