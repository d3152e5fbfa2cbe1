"""Build the product sales and delivery fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TYPE
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.model.dimensions import with_surrogate_key
from tiffinhouse.model.payments import ORDER_LINE_KEY
from tiffinhouse.model.tables import PRODUCT_FK
from tiffinhouse.operators.constraints import IS_VALID, validate_rows, not_null_rules
from tiffinhouse.operators.joins import union_all
from tiffinhouse.operators.membership import high_match_semi_join
from tiffinhouse.sources.schemas import CANCELLED, DELIVERY_MEASURES
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN


def sales_facts(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    by_product: bool = False,
) -> DataFrame:
    """Return the `booked_lines` of orders that exist in the model and are not cancelled.

    If no downstream step is keyed by order, set `by_product` to shuffle the items once, not twice.
    """
    non_cancelled = orders.where(F.col("order_status") != CANCELLED)
    if by_product:
        return _join_booked_lines_by_product(
            high_match_semi_join(order_items, non_cancelled.select("id")),
            products,
            payments,
        )
    lines = booked_lines(order_items, products, payments)
    return lines.join(non_cancelled.select("order_key"), "order_key", "left_semi")


def booked_lines(
    order_items: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order and product that has both an item in `order_items` and a payment.

    Duplicate products in an order keep the last complete item. Items with no match in the product
    dimension are dropped. Each incomplete item gets its own row, with its errors in `problems`.

    Items and payments are merged in a single shuffle on `order_key`, so downstream steps keyed by
    order can reuse the partitioning.
    """
    lines = extract_order_lines(order_items, "id as order_id", "order_key")
    lines = with_surrogate_key(lines, PRODUCT_FK, products)
    combined = union_all(
        [lines, payments.select(*ORDER_LINE_KEY, "bonus_payment", "bonus_grant")]
    )
    return _merge_items_with_payments(combined.repartition("order_key"))


def _join_booked_lines_by_product(
    order_items: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute `booked_lines` with a single shuffle of items, payments and products on `product_key`.

    Unlike `lookup_join`, a plain join produces the partitioning that the aggregation needs. AQE
    still splits skewed product partitions. Sorting by product improves shuffle compression.
    """
    lines = extract_order_lines(order_items, "id as order_id", "order_key")
    inputs = lines, payments.select(*ORDER_LINE_KEY, "bonus_payment", "bonus_grant")
    combined = union_all(df.sortWithinPartitions("product_key") for df in inputs)
    product_lookup = products.selectExpr(
        "product_id as product_key", "id as product_id"
    )
    return _merge_items_with_payments(
        combined.join(product_lookup, "product_key", "left")
    )


def _merge_items_with_payments(combined: DataFrame) -> DataFrame:
    """Merge each item row with its matching payment row and validate the result."""
    facts = (
        combined.groupBy(*ORDER_LINE_KEY, INVALID_ROW_ID_COLUMN)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.drop(
                    *ORDER_LINE_KEY, INVALID_ROW_ID_COLUMN
                ).columns
            )
        )
        .where(
            all_not_null("count", "bonus_payment", "product_id")
            | all_not_null(INVALID_ROW_ID_COLUMN)
        )
        .withColumn("total_sum", F.expr("price * count").try_cast(MONEY_TYPE))
    )
    facts = validate_rows(facts, not_null_rules("product_key", "price", "count"))
    return validate_rows(
        facts, {"total_sum too large": "total_sum is not null"}, only_if=IS_VALID
    )


def extract_order_lines(orders: DataFrame, *columns: str) -> DataFrame:
    """Return `product_key`, `price` and `count` of the last complete item per order and product.

    Incomplete items are also returned, with their array index in `INVALID_ROW_ID_COLUMN`. Sorting
    each order's item array makes duplicates adjacent, so deduplication needs no shuffle.
    """
    sort_expr = f"""sort_array(transform(order_items, (item, at) -> struct(
        if(item.id is null or item.price is null or item.quantity is null, at, null) as {INVALID_ROW_ID_COLUMN},
        item.id as product_key, at, item.price as price, item.quantity as count
    )))"""
    dedup_expr = f"""filter(lines, (line, n) -> line.{INVALID_ROW_ID_COLUMN} is not null
        or get(lines, n + 1).{INVALID_ROW_ID_COLUMN} is not null
        or not line.product_key <=> get(lines, n + 1).product_key
    )"""
    sorted_lines = orders.withColumn("lines", F.expr(sort_expr))
    return sorted_lines.selectExpr(*columns, f"inline({dedup_expr})").drop("at")


def build_delivery_facts(deliveries: DataFrame) -> DataFrame:
    """Build one fact row per delivery dimension row, using the measures on that row.

    Value ranges are not checked here. The ledger validation rules catch the affected months.
    """
    facts = deliveries.withColumnRenamed("delivery_id", "delivery_key").drop("address")
    return validate_rows(
        facts.withColumn("delivery_id", F.col("id")), not_null_rules(*DELIVERY_MEASURES)
    )
