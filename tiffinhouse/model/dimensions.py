"""Dimension table builders. Invalid rows are also returned, with their errors in `problems`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.times import (
    timestamp_literal,
    month_start,
    format_time_of_day,
    truncate_to_second,
)
from tiffinhouse.model.tables import (
    COURIER_FK,
    ORDER_FK,
    RESTAURANT_FK,
    TIMESTAMP_FK,
    USER_FK,
)
from tiffinhouse.operators.constraints import (
    IS_VALID,
    ERRORS_COLUMN,
    validate_rows,
    not_null_rules,
)
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.versions import latest
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN, ForeignKey

# Sentinel `active_to` value for current rows.
OPEN_END_TS = "2099-12-31 00:00:00"

PRODUCT_VERSION_COLUMNS = [
    "product_key",
    "product_name",
    "product_price",
    "restaurant_key",
]

# Display column used in reports for each parent dimension.
LABEL_COLUMNS = {
    RESTAURANT_FK: "restaurant_name",
    USER_FK: "user_login",
    COURIER_FK: "courier_name",
}


def build_user_dimension(users: DataFrame) -> DataFrame:
    rows = users.selectExpr(
        "id", "_id as user_id", "name as user_name", "login as user_login"
    )
    return validate_rows(rows, not_null_rules("user_name", "user_login"))


def build_restaurant_dimension(restaurants: DataFrame) -> DataFrame:
    """Build the restaurant dimension as SCD Type 1: updates overwrite the row without history."""
    rows = restaurants.select(
        "id",
        F.col("_id").alias("restaurant_id"),
        F.col("name").alias("restaurant_name"),
        truncate_to_second("update_ts").alias("active_from"),
        timestamp_literal(OPEN_END_TS).alias("active_to"),
    )
    return validate_rows(rows, not_null_rules("restaurant_name"))


def build_courier_dimension(couriers: DataFrame) -> DataFrame:
    rows = couriers.selectExpr("id", "_id as courier_id", "name as courier_name")
    return validate_rows(rows, not_null_rules("courier_name"))


def build_time_dimension(orders: DataFrame) -> DataFrame:
    """Build the time dimension with one row per order, reusing the order's id."""
    ts = F.col("ts")
    rows = orders.select("id", "order_key", truncate_to_second("order_ts").alias("ts"))
    date_parts = {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.day(ts),
        "time": format_time_of_day(ts),
        "date": F.to_date(ts),
    }
    return validate_rows(rows.withColumns(date_parts), not_null_rules("ts"))


def product_sightings(orders: DataFrame) -> DataFrame:
    """Return one observation of a product version (name, price and restaurant) per order item.

    Orders of every status are included, timestamped by their last update.
    """
    timestamp_cols = [
        F.col("update_ts").alias(name) for name in ("first_seen", "last_seen")
    ]
    items = order_items(orders, "order_key", "restaurant_key", *timestamp_cols)
    return validate_rows(
        items, not_null_rules("product_key", "product_name", "product_price")
    )


def monthly_sightings(orders: DataFrame) -> DataFrame:
    """Aggregate `product_sightings` by version and month. Invalid items remain separate rows."""
    month = month_start("first_seen").alias("month_start")
    invalid_row_id = F.when(
        ~F.expr(IS_VALID), F.concat_ws("/", "order_key", "position")
    ).alias(INVALID_ROW_ID_COLUMN)
    return (
        product_sightings(orders)
        .groupBy(month, *PRODUCT_VERSION_COLUMNS, ERRORS_COLUMN, invalid_row_id)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def build_product_dimension(
    observations: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build the product dimension from each product's latest version sold by a known restaurant."""
    versions = observations.groupBy(*PRODUCT_VERSION_COLUMNS).agg(
        F.min("first_seen").alias("active_from"), F.max("last_seen").alias("last_seen")
    )
    matched_versions = with_surrogate_key(
        versions, RESTAURANT_FK, restaurants, how="inner"
    )
    sort_cols = ["last_seen", "product_price", "product_name", "restaurant_key"]
    return (
        latest(matched_versions, ["product_key"], sort_cols)
        .withColumn("active_to", timestamp_literal(OPEN_END_TS))
        .withColumnRenamed("product_key", "product_id")
        .drop("last_seen")
    )


def order_dimension(
    orders: DataFrame, restaurants: DataFrame, users: DataFrame, labelled: bool = False
) -> DataFrame:
    """Resolve each order's restaurant, user and time keys. `timestamp_id` reuses the order's id."""
    rows = orders.select(
        "id",
        "order_key",
        "order_status",
        "restaurant_key",
        "user_key",
        truncate_to_second("order_ts").alias("order_ts"),
        F.when(F.col("order_ts").isNotNull(), F.col("id")).alias("timestamp_id"),
    )
    rows = with_surrogate_key(rows, RESTAURANT_FK, restaurants, labelled=labelled)
    rows = with_surrogate_key(rows, USER_FK, users, labelled=labelled)
    return validate_rows(
        rows,
        not_null_rules("order_status", "order_ts") | linked(RESTAURANT_FK, USER_FK),
    )


def normalize_delivery_keys(deliveries: DataFrame) -> DataFrame:
    """Rename typed deliveries' join keys to match the model and truncate `order_ts` to seconds."""
    column_mapping = {"order_id": "order_key", "courier_id": "courier_key"}
    return deliveries.withColumn(
        "order_ts", truncate_to_second("order_ts")
    ).withColumnsRenamed(column_mapping)


def delivery_dimension(
    deliveries: DataFrame,
    couriers: DataFrame,
    orders: DataFrame,
    times: DataFrame,
    labelled: bool = False,
    keys_apart: bool = False,
) -> DataFrame:
    """Resolve courier, order and time keys for the output of `normalize_delivery_keys`.

    Orders placed in the same second each have their own time row. Deliveries join to the one with
    the lowest id, since joining to all of them would fan out and pay the courier multiple times.

    With `keys_apart`, only the key columns go through the three joins, and each is pruned after its
    join. Full rows are then shuffled once instead of three times, at the cost of a second scan.
    """
    time_lookup = times.groupBy("ts").agg(F.min("id").alias("id"))
    parents = {ORDER_FK: orders, TIMESTAMP_FK: time_lookup, COURIER_FK: couriers}
    rows = deliveries
    if keys_apart:
        parents = {COURIER_FK: couriers} | parents
        rows = deliveries.select("id", *(fk.key for fk in parents))
    for fk, parent in parents.items():
        rows = with_surrogate_key(
            rows, fk, parent, labelled=labelled and fk in LABEL_COLUMNS
        )
    if keys_apart:
        rows = deliveries.join(rows.drop(*(fk.key for fk in parents)), "id")
    return validate_rows(
        rows, not_null_rules("address") | linked(ORDER_FK, COURIER_FK, TIMESTAMP_FK)
    )


def order_items(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode `order_items` into one row per item, including nulls, with the order's `columns`."""
    items = orders.select(
        *columns, F.posexplode("order_items").alias("position", "item")
    )
    fields = (
        "id as product_key",
        "name as product_name",
        "price as product_price",
        "quantity",
    )
    return items.selectExpr("*", *(f"item.{field}" for field in fields)).drop("item")


def with_surrogate_key(
    rows: DataFrame,
    fk: ForeignKey,
    parent: DataFrame,
    how: str = "left",
    labelled: bool = False,
) -> DataFrame:
    """Add the surrogate key for `fk` by looking up the parent's `id` on the natural key.

    If `labelled`, the same join also adds the parent's display column from `LABEL_COLUMNS`.
    """
    columns = [f"{fk.parent_key} as {fk.key}", f"id as {fk.surrogate}"]
    if labelled:
        columns.append(LABEL_COLUMNS[fk])
    return lookup_join(rows, parent.selectExpr(*columns), fk.key, how=how)


def with_parent_label(rows: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """Add the parent's `LABEL_COLUMNS` column to rows that already have the surrogate key."""
    return lookup_join(
        rows,
        parent.selectExpr(f"id as {fk.surrogate}", LABEL_COLUMNS[fk]),
        fk.surrogate,
    )


def linked(*links: ForeignKey) -> dict[str, str]:
    """Return foreign key rules for `validate_rows` that reject rows with no matching parent."""
    return {fk.missing: f"{fk.surrogate} is not null" for fk in links}
