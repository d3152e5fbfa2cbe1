"""Schemas of the source systems' tables and JSON payloads."""

from collections.abc import Mapping

from tiffinhouse.functions.json_fields import VARIANT_ARRAY_TYPE
from tiffinhouse.functions.money import MONEY_TYPE
from tiffinhouse.functions.times import TIMESTAMP_TYPE

# Documents and API records arrive as read logs, which contain every version that was read. Rows
# with the same `read_seq` are duplicates of a single read.
READ_LOG_COLUMNS = {"read_seq": "bigint", "read_at": TIMESTAMP_TYPE}

# The order system: document collections.

ORDER_SCHEMA = {
    "_id": "string",
    "date": TIMESTAMP_TYPE,
    "final_status": "string",
    "restaurant": "struct<id: string>",
    "user": "struct<id: string>",
    "order_items": f"array<struct<id: string, name: string, price: {MONEY_TYPE}, quantity: int>>",
    "statuses": f"array<struct<status: string, dttm: {TIMESTAMP_TYPE}>>",
    "remark": "string",
    "update_ts": TIMESTAMP_TYPE,
}
RESTAURANT_SCHEMA = {
    "_id": "string",
    "name": "string",
    "menu": f"array<struct<_id: string, name: string, price: {MONEY_TYPE}, category: string>>",
    "update_ts": TIMESTAMP_TYPE,
}
USER_SCHEMA = {
    "_id": "string",
    "name": "string",
    "login": "string",
    "update_ts": TIMESTAMP_TYPE,
}

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"

# The bonus system: relational tables, and the JSON payloads of its outbox.

BONUS_RANKS_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "bonus_percent": "decimal(19,5)",
    "min_payment_threshold": "decimal(19,5)",
}
BONUS_USERS_SCHEMA = {"id": "bigint", "order_user_id": "string"}
BONUS_OUTBOX_SCHEMA = {
    "id": "bigint",
    "event_ts": TIMESTAMP_TYPE,
    "event_type": "string",
    "event_value": "string",
}

TRANSACTION_EVENT = "bonus_transaction"
RANK_EVENT = "user_rank"
BALANCE_EVENT = "user_balance"

EVENT_FIELDS = {
    "user_id": "bigint",
    "order_id": "string",
    "product_payments": VARIANT_ARRAY_TYPE,
    "rank_id": "bigint",
    "balance": MONEY_TYPE,
}
PAYMENT_FIELDS = {
    "product_id": "string",
    "product_cost": MONEY_TYPE,
    "bonus_payment": MONEY_TYPE,
    "bonus_grant": MONEY_TYPE,
}

# The courier system: JSON records from a paginated API.

API_RECORDS_SCHEMA = {**READ_LOG_COLUMNS, "payload": "string"}
COURIER_FIELDS = {"_id": "string", "name": "string"}
DELIVERY_FIELDS = {
    "delivery_id": "string",
    "order_id": "string",
    "courier_id": "string",
    "address": "string",
    "order_ts": TIMESTAMP_TYPE,
    "delivery_ts": TIMESTAMP_TYPE,
    "rate": "int",
    "sum": MONEY_TYPE,
    "tip_sum": MONEY_TYPE,
}
DELIVERY_DETAILS = ("address", "order_id", "courier_id", "order_ts")
DELIVERY_MEASURES = ("rate", "sum", "tip_sum")

LOAD_CURSORS_SCHEMA = {
    "id": "bigint",
    "workflow_key": "string",
    "workflow_settings": "string",
}

SOURCE_SCHEMAS = {
    "order_docs": {**READ_LOG_COLUMNS, **ORDER_SCHEMA},
    "restaurant_docs": {**READ_LOG_COLUMNS, **RESTAURANT_SCHEMA},
    "user_docs": {**READ_LOG_COLUMNS, **USER_SCHEMA},
    "bonus_ranks": BONUS_RANKS_SCHEMA,
    "bonus_users": BONUS_USERS_SCHEMA,
    "bonus_outbox": BONUS_OUTBOX_SCHEMA,
    "courier_records": API_RECORDS_SCHEMA,
    "delivery_records": API_RECORDS_SCHEMA,
    "load_cursors": LOAD_CURSORS_SCHEMA,
}


def pick(schema: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return the subset of a schema with the given field names."""
    return {name: schema[name] for name in names}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
