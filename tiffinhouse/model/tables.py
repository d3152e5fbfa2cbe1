"""Warehouse table definitions, grouped by layer."""

from tiffinhouse.functions.money import MONEY_TYPE
from tiffinhouse.functions.times import TIMESTAMP_TYPE
from tiffinhouse.sources import schemas
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN, ForeignKey, TableSpec

# Staging layer: raw source data. Documents and API records are stored in full as JSON strings to
# preserve fields that are not modelled yet.

STG_BONUS_RANKS = TableSpec(
    "staging", "stg_bonus_ranks", schemas.BONUS_RANKS_SCHEMA, ("id",)
)
STG_BONUS_USERS = TableSpec(
    "staging", "stg_bonus_users", schemas.BONUS_USERS_SCHEMA, ("id",)
)
STG_BONUS_EVENTS = TableSpec(
    "staging", "stg_bonus_events", schemas.BONUS_OUTBOX_SCHEMA, ("id",)
)

_ENVELOPE_COLUMNS = {"id": "bigint", "object_id": "string", "object_value": "string"}
_NULLABLE_IF_IMPORTED = ("read_seq",)


def _document_staging_spec(name: str) -> TableSpec:
    return TableSpec(
        "staging",
        name,
        {**_ENVELOPE_COLUMNS, "update_ts": TIMESTAMP_TYPE, "read_seq": "bigint"},
        key=("object_id",),
        newest_by=("update_ts", "read_seq"),
        generates_id=True,
        optional=_NULLABLE_IF_IMPORTED,
        sorted_by=("update_ts",),
    )


def _record_staging_spec(name: str) -> TableSpec:
    return TableSpec(
        "staging",
        name,
        {**_ENVELOPE_COLUMNS, "read_seq": "bigint", INVALID_ROW_ID_COLUMN: "bigint"},
        key=("object_id", INVALID_ROW_ID_COLUMN),
        newest_by=("read_seq",),
        generates_id=True,
        optional=_NULLABLE_IF_IMPORTED,
        sorted_by=("read_seq",),
    )


STG_RESTAURANTS = _document_staging_spec("stg_restaurants")
STG_USERS = _document_staging_spec("stg_users")
STG_ORDERS = _document_staging_spec("stg_orders")
STG_COURIERS = _record_staging_spec("stg_couriers")
STG_DELIVERIES = _record_staging_spec("stg_deliveries")

# Buffers the latest record of each delivery, sorted by order time, for windowed staging loads.
DELIVERY_INBOX = TableSpec(
    "staging",
    "delivery_inbox",
    {
        "object_id": "string",
        "object_value": "string",
        "order_ts": TIMESTAMP_TYPE,
        "read_seq": "bigint",
        INVALID_ROW_ID_COLUMN: "bigint",
    },
    key=STG_DELIVERIES.key,
    newest_by=STG_DELIVERIES.newest_by,
    sorted_by=("order_ts",),
)

# Parsed layer: the two largest staging tables each feed several model tables, so their JSON is
# parsed once and materialized.

PARSED_ORDERS = TableSpec(
    "parsed",
    "parsed_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "order_status": "string",
        "restaurant_key": "string",
        "user_key": "string",
        "order_ts": TIMESTAMP_TYPE,
        "order_items": schemas.ORDER_SCHEMA["order_items"],
        "update_ts": TIMESTAMP_TYPE,
    },
    key=("order_key",),
    optional=("order_status", "restaurant_key", "user_key", "order_ts", "order_items"),
    sorted_by=("update_ts",),
)
PARSED_PAYMENTS = TableSpec(
    "parsed",
    "parsed_payments",
    {
        "order_key": "string",
        "product_key": "string",
        "event_id": "bigint",
        "position": "int",
        "bonus_payment": MONEY_TYPE,
        "bonus_grant": MONEY_TYPE,
        INVALID_ROW_ID_COLUMN: "string",
    },
    key=("order_key", "product_key", INVALID_ROW_ID_COLUMN),
    newest_by=("event_id", "position"),
    sorted_by=("event_id",),
    looked_up_by=("product_key",),
)

# When each product version was first and last ordered, grouped by order update month. Amending an
# order can retract an observation, in which case only that restaurant's month is recomputed.
PRODUCT_OBSERVATIONS = TableSpec(
    "parsed",
    "product_sightings",
    {
        "month_start": "date",
        "product_key": "string",
        "product_name": "string",
        "product_price": MONEY_TYPE,
        "restaurant_key": "string",
        "first_seen": TIMESTAMP_TYPE,
        "last_seen": TIMESTAMP_TYPE,
        INVALID_ROW_ID_COLUMN: "string",
    },
    key=(
        "product_key",
        "month_start",
        "product_name",
        "product_price",
        "restaurant_key",
        INVALID_ROW_ID_COLUMN,
    ),
    optional=("restaurant_key",),
    looked_up_by=("restaurant_key",),
)

# Model layer: rows reuse the surrogate `id` assigned in staging; only products generate their own.
# In an entity's own dimension, `<entity>_id` is the natural key. Everywhere else it is the
# surrogate key, and the natural key is `<entity>_key`.

DM_USERS = TableSpec(
    "model",
    "dm_users",
    {
        "id": "bigint",
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
    },
    key=("id",),
    looked_up_by=("user_id",),
)
DM_RESTAURANTS = TableSpec(
    "model",
    "dm_restaurants",
    {
        "id": "bigint",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
    },
    key=("id",),
    looked_up_by=("restaurant_id",),
)
DM_TIMESTAMPS = TableSpec(
    "model",
    "dm_timestamps",
    {
        "id": "bigint",
        "order_key": "string",
        "ts": TIMESTAMP_TYPE,
        "year": "int",
        "month": "int",
        "day": "int",
        "time": "string",
        "date": "date",
    },
    key=("id",),
    sorted_by=("ts",),
)
DM_COURIERS = TableSpec(
    "model",
    "dm_couriers",
    {"id": "bigint", "courier_id": "string", "courier_name": "string"},
    key=("id",),
    audited=True,
)

USER_FK = ForeignKey("user_id", "user_key", DM_USERS, "user_id")
RESTAURANT_FK = ForeignKey(
    "restaurant_id", "restaurant_key", DM_RESTAURANTS, "restaurant_id"
)
TIMESTAMP_BY_ORDER_FK = ForeignKey(
    "timestamp_id", "order_key", DM_TIMESTAMPS, "order_key"
)
TIMESTAMP_FK = ForeignKey("timestamp_id", "order_ts", DM_TIMESTAMPS, "ts")
COURIER_FK = ForeignKey("courier_id", "courier_key", DM_COURIERS, "courier_id")

DM_PRODUCTS = TableSpec(
    "model",
    "dm_products",
    {
        "id": "bigint",
        "product_id": "string",
        "product_name": "string",
        "product_price": MONEY_TYPE,
        "restaurant_key": "string",
        "active_from": TIMESTAMP_TYPE,
        "active_to": TIMESTAMP_TYPE,
        "restaurant_id": "bigint",
    },
    key=("product_id",),
    generates_id=True,
    links=(RESTAURANT_FK,),
    summed=("product_price",),
)
DM_ORDERS = TableSpec(
    "model",
    "dm_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "order_status": "string",
        "restaurant_key": "string",
        "user_key": "string",
        "order_ts": TIMESTAMP_TYPE,
        "restaurant_id": "bigint",
        "user_id": "bigint",
        "timestamp_id": "bigint",
    },
    key=("id",),
    links=(RESTAURANT_FK, USER_FK, TIMESTAMP_BY_ORDER_FK),
    sorted_by=("order_ts",),
    looked_up_by=("order_key", "user_key"),
)

PRODUCT_FK = ForeignKey("product_id", "product_key", DM_PRODUCTS, "product_id")
ORDER_FK = ForeignKey("order_id", "order_key", DM_ORDERS, "order_key")

FCT_PRODUCT_SALES = TableSpec(
    "model",
    "fct_product_sales",
    {
        "order_key": "string",
        "product_key": "string",
        "count": "int",
        "price": MONEY_TYPE,
        "total_sum": MONEY_TYPE,
        "bonus_payment": MONEY_TYPE,
        "bonus_grant": MONEY_TYPE,
        "order_id": "bigint",
        "product_id": "bigint",
        INVALID_ROW_ID_COLUMN: "int",
    },
    key=("order_id", "product_id", INVALID_ROW_ID_COLUMN),
    links=(ORDER_FK, PRODUCT_FK),
    summed=("total_sum",),
    looked_up_by=("order_key",),
)

_DELIVERY_COLUMNS = {
    "order_key": "string",
    "courier_key": "string",
    "order_ts": TIMESTAMP_TYPE,
    "order_id": "bigint",
    "courier_id": "bigint",
    "timestamp_id": "bigint",
    **schemas.pick(schemas.DELIVERY_FIELDS, *schemas.DELIVERY_MEASURES),
}
DM_DELIVERIES = TableSpec(
    "model",
    "dm_deliveries",
    {"id": "bigint", "delivery_id": "string", "address": "string", **_DELIVERY_COLUMNS},
    key=("id",),
    carried=schemas.DELIVERY_MEASURES,
    links=(ORDER_FK, COURIER_FK, TIMESTAMP_FK),
    audited=True,
    sorted_by=("order_ts",),
    looked_up_by=("order_key",),
)

DELIVERY_FK = ForeignKey("delivery_id", "delivery_key", DM_DELIVERIES, "delivery_id")

FCT_DELIVERIES = TableSpec(
    "model",
    "fct_deliveries",
    {
        "id": "bigint",
        "delivery_key": "string",
        "delivery_id": "bigint",
        **_DELIVERY_COLUMNS,
    },
    key=("id",),
    links=(DELIVERY_FK, ORDER_FK, COURIER_FK, TIMESTAMP_FK),
    audited=True,
    summed=("sum", "tip_sum"),
    sorted_by=("order_ts",),
)

# Mart layer: marts are consumed outside the warehouse, so they identify payees by natural key. The
# payee name is set when a row is first inserted and is never updated.

SETTLEMENT_REPORT = TableSpec(
    "marts",
    "settlement_report",
    {
        "restaurant_key": "string",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        "orders_total_sum": MONEY_TYPE,
        "orders_bonus_payment_sum": MONEY_TYPE,
        "orders_bonus_granted_sum": MONEY_TYPE,
        "order_processing_fee": MONEY_TYPE,
        "restaurant_reward_sum": MONEY_TYPE,
    },
    key=("restaurant_key", "settlement_date"),
    fixed=("restaurant_name",),
    audited=True,
    summed=("restaurant_reward_sum",),
    sorted_by=("settlement_date",),
)
COURIER_LEDGER = TableSpec(
    "marts",
    "courier_ledger",
    {
        "id": "bigint",
        "courier_key": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_count": "bigint",
        "orders_total_sum": MONEY_TYPE,
        "rate_avg": "decimal(14,1)",
        "order_processing_fee": MONEY_TYPE,
        "courier_order_sum": MONEY_TYPE,
        "courier_tips_sum": MONEY_TYPE,
        "courier_reward_sum": MONEY_TYPE,
    },
    key=("courier_key", "settlement_year", "settlement_month"),
    fixed=("courier_name",),
    generates_id=True,
    audited=True,
    summed=("courier_reward_sum",),
)

BONUS_STAGING_TABLES = (STG_BONUS_RANKS, STG_BONUS_USERS, STG_BONUS_EVENTS)
ORDER_STAGING_TABLES = (STG_RESTAURANTS, STG_USERS, STG_ORDERS)
DELIVERY_STAGING_TABLES = (STG_COURIERS, STG_DELIVERIES)
ORDER_MODEL_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_PRODUCTS,
    DM_ORDERS,
    FCT_PRODUCT_SALES,
)
DELIVERY_MODEL_TABLES = (DM_COURIERS, DM_DELIVERIES, FCT_DELIVERIES)
MART_TABLES = (SETTLEMENT_REPORT, COURIER_LEDGER)

# The column summed as each table's control total when reconciling a full refresh.
CONTROL_TOTAL_COLUMNS = {
    FCT_PRODUCT_SALES: "total_sum",
    FCT_DELIVERIES: "sum",
    SETTLEMENT_REPORT: "restaurant_reward_sum",
    COURIER_LEDGER: "courier_reward_sum",
}

STAGING_TABLES = BONUS_STAGING_TABLES + ORDER_STAGING_TABLES + DELIVERY_STAGING_TABLES
PUBLISHED_TABLES = (
    STAGING_TABLES + ORDER_MODEL_TABLES + DELIVERY_MODEL_TABLES + MART_TABLES
)
ALL_TABLES = (*PUBLISHED_TABLES, PARSED_ORDERS, PARSED_PAYMENTS, PRODUCT_OBSERVATIONS)
