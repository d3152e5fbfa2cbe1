"""Loads from staged users, restaurants, orders and bonus events into the sales model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.model import dimensions
from tiffinhouse.model.documents import (
    ORDER_HEADER_FIELDS,
    order_field,
    parse_staged_documents,
)
from tiffinhouse.model.facts import sales_facts
from tiffinhouse.model.payments import build_payment_rows
from tiffinhouse.model.tables import (
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    PARSED_ORDERS,
    PARSED_PAYMENTS,
    PRODUCT_OBSERVATIONS,
    STG_BONUS_EVENTS,
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    RESTAURANT_FK,
    USER_FK,
)
from tiffinhouse.operators.constraints import ERRORS_COLUMN
from tiffinhouse.operators.joins import union_all
from tiffinhouse.plans.increment import Increment, TableLoad
from tiffinhouse.sources.schemas import (
    ORDER_SCHEMA,
    RESTAURANT_SCHEMA,
    USER_SCHEMA,
    pick,
)


def parse_orders(run: Increment) -> None:
    fields = pick(
        ORDER_SCHEMA, "date", "final_status", "restaurant", "user", "order_items"
    )
    orders = parse_staged_documents(run.changes(STG_ORDERS).accepted(), fields)
    orders = orders.select("*", *map(order_field, ORDER_HEADER_FIELDS))
    run.target.upsert(orders.withColumnRenamed("_id", "order_key"))


def parse_payments(run: Increment) -> None:
    run.target.upsert(build_payment_rows(run.changes(STG_BONUS_EVENTS).accepted()))


def load_users(run: Increment) -> None:
    users = parse_staged_documents(
        run.changes(STG_USERS).accepted(), pick(USER_SCHEMA, "name", "login")
    )
    run.target.upsert(dimensions.build_user_dimension(users))


def load_restaurants(run: Increment) -> None:
    staged = run.changes(STG_RESTAURANTS).accepted()
    restaurants = parse_staged_documents(staged, pick(RESTAURANT_SCHEMA, "name"))
    run.target.upsert(dimensions.build_restaurant_dimension(restaurants))


def load_timestamps(run: Increment) -> None:
    run.target.upsert(
        dimensions.build_time_dimension(run.changes(PARSED_ORDERS).accepted())
    )


def load_sightings(run: Increment) -> None:
    """Extend the stored time ranges with new product observations.

    A restaurant's orders for a month are rescanned only if an updated order may have removed the
    first or last observation of a product version.
    """
    if run.in_bulk:
        return run.target.replace(dimensions.monthly_sightings(run.read(PARSED_ORDERS)))
    key = PRODUCT_OBSERVATIONS.key
    changes = run.changes(PARSED_ORDERS)
    added, removed = map(
        dimensions.monthly_sightings, (changes.accepted(), changes.superseded())
    )
    scope = run.scope(
        union_all(
            [_select_time_ranges(added, "gained"), _select_time_ranges(removed, "lost")]
        ),
        *key,
    )
    key_filter = scope.matching(*key)
    existing = _select_time_ranges(run.target.snapshot().rows(key_filter), "stored")
    merged = _merge_time_ranges(union_all([scope.rows, existing]))

    observations = merged.where(~F.col("doubtful"))
    recompute_keys = run.keys([merged.where("doubtful")], *key)
    if recompute_keys.size:
        orders = run.read_months(
            PARSED_ORDERS, "update_ts", recompute_keys, "restaurant_key"
        )
        recomputed = recompute_keys.matching(*key)(dimensions.monthly_sightings(orders))
        observations = union_all([observations, recomputed])
    return run.target.replace(observations, key_filter)


def load_products(run: Increment) -> None:
    key_filter = run.affected("product_key", changed=_find_products_to_recompute)
    observations = run.read(PRODUCT_OBSERVATIONS, key_filter)
    restaurants = run.read(DM_RESTAURANTS)
    run.target.replace(
        dimensions.build_product_dimension(observations, restaurants),
        within=lambda df: key_filter(df.withColumn("product_key", F.col("product_id"))),
    )


def load_orders(run: Increment) -> None:
    updates = (
        run.changes(PARSED_ORDERS)
        .accepted()
        .select("id", "order_key", *ORDER_HEADER_FIELDS)
    )
    run.link(updates, dimensions.order_dimension, RESTAURANT_FK, USER_FK)


def load_product_sales(run: Increment) -> None:
    """Recompute the sales facts of changed orders and delete stale facts."""
    build_filter = run.roughly_affected if run.in_bulk else run.affected
    key_filter = build_filter("order_key", changed=_find_orders_to_recompute)
    parsed_orders = run.read(PARSED_ORDERS, key_filter)
    products = run.read(DM_PRODUCTS)
    if not run.in_bulk:
        parsed_orders = run.scope(parsed_orders).rows
        product_ids = parsed_orders.select(
            F.explode("order_items.id").alias("product_id")
        ).dropna()
        products = run.read(
            DM_PRODUCTS, run.keys([product_ids], "product_id").matching("product_id")
        )
    orders = run.read(DM_ORDERS, key_filter)
    payments = run.read(PARSED_PAYMENTS, key_filter)
    sales = sales_facts(parsed_orders, orders, products, payments, run.in_bulk)
    run.target.replace(sales, within=key_filter, mostly_new=run.in_bulk)


def _select_time_ranges(observations: DataFrame, name: str) -> DataFrame:
    time_range = F.struct("first_seen", "last_seen", ERRORS_COLUMN).alias(name)
    return observations.select(*PRODUCT_OBSERVATIONS.key, time_range)


def _merge_time_ranges(time_ranges: DataFrame) -> DataFrame:
    """Merge the existing and added time ranges of each product version.

    The `doubtful` column flags versions whose range may shrink because of removed observations.
    """
    aggregates = [
        F.max(column).alias(column) for column in ("stored", "gained", "lost")
    ]
    versions = time_ranges.groupBy(*PRODUCT_OBSERVATIONS.key).agg(*aggregates)

    def is_bound_removed(bound: str, op: str) -> str:
        is_replaced = f"(gained.{bound} {op} stored.{bound}) is true"
        return f"((lost.{bound} {op} stored.{bound}) is true and not ({is_replaced}))"

    return versions.where("stored is not null or gained is not null").selectExpr(
        *PRODUCT_OBSERVATIONS.key,
        "least(stored.first_seen, gained.first_seen) as first_seen",
        "greatest(stored.last_seen, gained.last_seen) as last_seen",
        f"coalesce(gained.{ERRORS_COLUMN}, stored.{ERRORS_COLUMN}) as {ERRORS_COLUMN}",
        f"{is_bound_removed('first_seen', '<=')} or {is_bound_removed('last_seen', '>=')} as doubtful",
    )


def _find_products_to_recompute(run: Increment) -> list[DataFrame]:
    """Return products whose observations changed or whose restaurant was added or removed."""
    changed = [run.changes(PRODUCT_OBSERVATIONS).touched()]
    if run.changes(DM_RESTAURANTS).loads:
        restaurants = run.scope(
            run.changes(DM_RESTAURANTS).moved("restaurant_id"), "restaurant_id"
        )
        changed.append(
            run.read(
                PRODUCT_OBSERVATIONS,
                restaurants.matching(restaurant_key="restaurant_id"),
            )
        )
    return changed


def _find_orders_to_recompute(run: Increment) -> list[DataFrame]:
    """Return orders that changed, have changed payments, or contain an added or removed product."""
    changed = [
        run.changes(spec).touched()
        for spec in (PARSED_ORDERS, DM_ORDERS, PARSED_PAYMENTS)
    ]
    if run.changes(DM_PRODUCTS).loads:
        products = run.scope(run.changes(DM_PRODUCTS).moved("product_id"), "product_id")
        changed.append(
            run.read(PARSED_PAYMENTS, products.matching(product_key="product_id"))
        )
    return changed


LOADS = (
    TableLoad(PARSED_ORDERS, (STG_ORDERS,), parse_orders),
    TableLoad(PARSED_PAYMENTS, (STG_BONUS_EVENTS,), parse_payments),
    TableLoad(DM_USERS, (STG_USERS,), load_users),
    TableLoad(DM_RESTAURANTS, (STG_RESTAURANTS,), load_restaurants),
    TableLoad(DM_TIMESTAMPS, (PARSED_ORDERS,), load_timestamps),
    TableLoad(PRODUCT_OBSERVATIONS, (PARSED_ORDERS,), load_sightings),
    TableLoad(DM_PRODUCTS, (PRODUCT_OBSERVATIONS, DM_RESTAURANTS), load_products),
    TableLoad(
        DM_ORDERS, (PARSED_ORDERS, DM_RESTAURANTS, DM_USERS, DM_TIMESTAMPS), load_orders
    ),
    TableLoad(
        FCT_PRODUCT_SALES,
        (PARSED_ORDERS, PARSED_PAYMENTS, DM_ORDERS, DM_PRODUCTS),
        load_product_sales,
    ),
)
