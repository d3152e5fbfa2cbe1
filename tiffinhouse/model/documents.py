"""Get the latest version of documents and API records from read logs or staging tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import parse_json_fields
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.operators.versions import latest, latest_of_wide
from tiffinhouse.sources.schemas import (
    CLOSED,
    COURIER_FIELDS,
    DELIVERY_FIELDS,
    to_ddl,
    pick,
)

# Maps model column names to field paths in the order document.
ORDER_HEADER_FIELDS = {
    "order_status": "final_status",
    "restaurant_key": "restaurant.id",
    "user_key": "user.id",
    "order_ts": "date",
}


def get_latest_documents(
    read_log: DataFrame, *columns: Column | str, wide: bool = False
) -> DataFrame:
    """Return `_id`, `update_ts`, `read_seq` and `columns` for the latest version of each `_id`.

    The columns are projected first, so only their results are shuffled. Set `wide` if the projected
    rows are still large and no downstream step is keyed by `_id`; most rows then skip the shuffle.
    """
    # Filter nulls up front: joins would infer this filter on only some branches, preventing reuse.
    versions = read_log.where(all_not_null("_id")).select(
        "_id", "update_ts", "read_seq", *columns
    )
    return (latest_of_wide if wide else latest)(
        versions, ["_id"], ["update_ts", "read_seq"]
    )


def get_latest_orders(
    order_docs: DataFrame, *columns: Column | str, wide: bool = False
) -> DataFrame:
    """Return the latest version per `order_key`. `columns` may use `ORDER_HEADER_FIELDS` names."""
    selected = [
        order_field(column) if isinstance(column, str) else column for column in columns
    ]
    return get_latest_documents(order_docs, *selected, wide=wide).withColumnRenamed(
        "_id", "order_key"
    )


def get_closed_orders(order_docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `order_key` and `columns` for currently closed orders, dropping rows with any null."""
    orders = get_latest_orders(order_docs, "order_status", *columns)
    closed = orders.where(F.col("order_status") == CLOSED)
    closed = closed.drop("order_status", "update_ts", "read_seq")
    return closed.where(all_not_null(*closed.columns))


def order_field(name: str) -> Column:
    return F.col(ORDER_HEADER_FIELDS.get(name, name)).alias(name)


def get_latest_couriers(courier_records: DataFrame) -> DataFrame:
    """Return `_id` and `name` from each courier's latest record."""
    return _get_latest_records(courier_records, "_id", COURIER_FIELDS)


def get_latest_deliveries(delivery_records: DataFrame, *fields: str) -> DataFrame:
    """Return `delivery_id` and the given typed fields from each delivery's latest record."""
    selected_fields = pick(DELIVERY_FIELDS, "delivery_id", *fields)
    return _get_latest_records(delivery_records, "delivery_id", selected_fields)


def get_deliveries_with_valid_times(
    delivery_records: DataFrame, *fields: str
) -> DataFrame:
    """Return the latest deliveries where both timestamps are set and `delivery_ts >= order_ts`."""
    deliveries = get_latest_deliveries(
        delivery_records, "order_ts", "delivery_ts", *fields
    )
    return deliveries.where(F.col("delivery_ts") >= F.col("order_ts"))


def parse_staged_documents(staged: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse a staging table into the output format of `get_latest_documents`, plus its `id`.

    Staging serialized this JSON from typed columns, so malformed JSON is an error and fails fast.
    """
    document = F.from_json("object_value", to_ddl(fields), {"mode": "FAILFAST"})
    key = F.col("object_id").alias("_id")
    return staged.select(
        "id", key, "update_ts", "read_seq", F.inline(F.array(document))
    )


def parse_staged_records(
    staged: DataFrame, key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Return `id`, `key` and the typed fields of staged API records with a non-null key."""
    keyed = staged.where(all_not_null("object_id")).withColumnRenamed("object_id", key)
    return parse_json_fields(keyed, "object_value", fields).select("id", key, *fields)


def _get_latest_records(
    records: DataFrame, key: str, fields: Mapping[str, str]
) -> DataFrame:
    parsed = parse_json_fields(records, "payload", fields).select("read_seq", *fields)
    return latest(parsed.where(all_not_null(key)), [key], ["read_seq"]).drop("read_seq")
