"""Reconciliation checks across the order, bonus and courier systems and the settlement report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE, basket_value, coalesce_zero
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.model.dimensions import order_items
from tiffinhouse.model.documents import (
    get_closed_orders,
    get_latest_deliveries,
    get_latest_documents,
    get_latest_orders,
)
from tiffinhouse.model.facts import extract_order_lines
from tiffinhouse.model.payments import ORDER_LINE_KEY, get_effective_payments
from tiffinhouse.model.views import DerivedModel, open_model
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.running import aggregate_as_of
from tiffinhouse.sources.cursor_scans import document_in_scope
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import CANCELLED, CLOSED
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN


def reconcile_bonus_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unmatched payments, payments for cancelled orders, overpayments and unpaid items."""
    sources = Sources.in_folder(spark, source_dir)
    orders = get_latest_orders(sources["order_docs"], "order_status", "order_items")
    lines = extract_order_lines(orders, "order_key", "order_status").where(
        F.col(INVALID_ROW_ID_COLUMN).isNull()
    )
    lines = lines.withColumn(
        "line_total", F.expr("price * count").cast(MONEY_TOTAL_TYPE)
    )

    status = F.col("order_status")
    payment = F.col("bonus_payment")
    finding = (
        F.when(F.col("line_total").isNull(), "no_item")
        .when(payment.isNotNull() & (status == CANCELLED), "cancelled_order")
        .when(payment > F.col("line_total"), "overpaid")
        .when(payment.isNull() & (status == CLOSED), "no_payment")
    )
    joined = lines.join(
        get_effective_payments(sources["bonus_outbox"]), ORDER_LINE_KEY, "full_outer"
    )
    findings = joined.select(
        *ORDER_LINE_KEY, finding.alias("finding"), "line_total", payment
    )
    return findings.dropna(subset=["finding"])


def reconcile_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mismatches between orders and deliveries.

    Flags deliveries of unknown or unclosed orders, and closed orders with no delivery, multiple
    deliveries or a delivered amount that differs from the order value.
    """
    sources = Sources.in_folder(spark, source_dir)
    order_value = basket_value().alias("order_value")
    orders = get_latest_orders(sources["order_docs"], "order_status", order_value)
    delivery_totals = (
        get_latest_deliveries(sources["delivery_records"], "order_id", "sum")
        .dropna(subset=["order_id"])
        .groupBy(F.col("order_id").alias("order_key"))
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("sum").cast(MONEY_TOTAL_TYPE).alias("delivered_sum"),
        )
    )
    delivery_count = coalesce_zero("deliveries")
    is_closed = F.col("order_status").eqNullSafe(CLOSED)
    finding = (
        F.when(F.col("order_value").isNull(), "unknown_order")
        .when(delivery_count == 0, F.when(is_closed, "not_delivered"))
        .when(~is_closed, "not_closed")
        .when(delivery_count > 1, "several_deliveries")
        .when(~F.col("delivered_sum").eqNullSafe(F.col("order_value")), "sum_differs")
    )
    findings = orders.join(delivery_totals, "order_key", "full_outer").select(
        "order_key",
        finding.alias("finding"),
        "order_value",
        delivery_count.alias("deliveries"),
        "delivered_sum",
    )
    return findings.dropna(subset=["finding"])


def unsettled_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return closed orders that are not fully settled, with the stage that dropped the revenue.

    The order log is scanned once. Without a warehouse, the model is derived from the same shuffle.
    """
    sources = Sources.in_folder(spark, source_dir)
    if warehouse_dir:
        model = open_model(spark, source_dir, warehouse_dir)
    else:
        fields = "final_status", "restaurant", "user", "date", "order_items"
        sources = sources.replacing(
            order_docs=get_latest_documents(sources["order_docs"], *fields)
        )
        model = DerivedModel(sources)
    order_value = basket_value().alias("order_value")
    orders = get_latest_orders(
        sources["order_docs"], "order_status", "restaurant_key", order_value
    )
    closed_orders = orders.where(F.col("order_status") == CLOSED)
    model_orders = model.orders.select("order_key", F.lit(True).alias("in_model"))
    sales_totals = model.sales.groupBy("order_key").agg(
        F.sum("total_sum").cast(MONEY_TOTAL_TYPE).alias("sold")
    )

    reason = (
        F.when(~document_in_scope().eqNullSafe(True), "not_staged")
        .when(F.col("in_model").isNull(), "not_in_model")
        .when(F.col("sold").isNull(), "no_facts")
        .otherwise("lines_lost")
    )
    joined = closed_orders.join(model_orders, "order_key", "left").join(
        sales_totals, "order_key", "left"
    )
    return joined.where(F.col("order_value") != coalesce_zero("sold")).select(
        "order_key",
        "restaurant_key",
        "order_value",
        coalesce_zero("sold").alias("settled_value"),
        (F.col("order_value") - coalesce_zero("sold"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("difference"),
        reason.alias("reason"),
    )


def menu_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return items of closed orders whose price differs from the menu price as of order time."""
    sources = Sources.in_folder(spark, source_dir)
    menus = sources["restaurant_docs"].where(all_not_null("update_ts"))
    menu_versions = menus.select(
        F.col("_id").alias("restaurant_key"),
        F.col("update_ts").alias("order_ts"),
        F.struct("update_ts", "read_seq").alias("in_force"),
    )
    prices = (
        menus.select(
            F.col("read_seq").alias("menu_seq"),
            F.posexplode("menu").alias("at", "entry"),
        )
        .groupBy("menu_seq", F.col("entry._id").alias("product_key"))
        .agg(F.max_by("entry.price", "at").alias("menu_price"))
    )

    orders = get_closed_orders(
        sources["order_docs"], "restaurant_key", "order_ts", "order_items"
    )
    orders = aggregate_as_of(
        orders, menu_versions, ["restaurant_key"], "order_ts", {"in_force": F.max}
    )
    items = order_items(
        orders, "order_key", F.col("in_force.read_seq").alias("menu_seq")
    )

    difference = F.col("product_price") - F.col("menu_price")
    return (
        lookup_join(items, prices, "menu_seq", "product_key", how="inner")
        .where(difference != 0)
        .select(
            "order_key",
            "position",
            "product_key",
            F.col("product_price").alias("charged_price"),
            "menu_price",
            (difference * F.col("quantity")).cast(MONEY_TOTAL_TYPE).alias("overcharge"),
        )
    )
