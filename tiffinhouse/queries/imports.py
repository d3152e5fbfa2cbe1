"""One-off imports that do not come from the regular extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import parse_json_fields
from tiffinhouse.functions.money import basket_value
from tiffinhouse.model.documents import order_field
from tiffinhouse.runtime.scratch import new_scratch_path
from tiffinhouse.sources.dumps import import_dump
from tiffinhouse.sources.paged_api import PagedApi, read_records
from tiffinhouse.sources.schemas import DELIVERY_FIELDS, SOURCE_SCHEMAS, pick


def orders_in_dump(
    spark: SparkSession, dump_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Import a JSON Lines dump and return each order with its value, excluding corrupt records."""
    target_dir = target_dir or new_scratch_path(spark, "order-dump")
    orders = import_dump(
        spark, dump_dir, SOURCE_SCHEMAS["order_docs"], target_dir
    ).documents
    fields = (
        "order_ts",
        "final_status",
        "restaurant_key",
        "user_key",
        "remark",
        "update_ts",
    )
    return orders.select(
        "read_seq",
        F.col("_id").alias("order_key"),
        *map(order_field, fields),
        F.array_size("order_items").alias("item_count"),
        basket_value().alias("order_value"),
    )


def deliveries_in_api(spark: SparkSession, api: PagedApi) -> DataFrame:
    """Fetch all pages from the delivery API and return each delivery with its page offset."""
    fields = pick(DELIVERY_FIELDS, "delivery_id", "order_id", "courier_id", "sum")
    return parse_json_fields(read_records(spark, api), "payload", fields).select(
        "delivery_id", "page_offset", "position", "order_id", "courier_id", "sum"
    )
