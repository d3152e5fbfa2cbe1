"""Extract bonus points spent and earned per order line from the bonus system's outbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import (
    DOCUMENT_COLUMN,
    extract_fields,
    parse_json_fields,
)
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.model.staging import event_rows
from tiffinhouse.operators.constraints import (
    IS_VALID,
    ERRORS_COLUMN,
    validate_rows,
    not_null_rules,
    filter_valid,
)
from tiffinhouse.operators.membership import (
    filter_bloom_matches,
    build_duplicate_key_filter,
    filter_bloom_misses,
)
from tiffinhouse.operators.versions import latest
from tiffinhouse.runtime.partitioning import is_large_scan
from tiffinhouse.sources.cursor_scans import id_in_scope
from tiffinhouse.sources.schemas import (
    EVENT_FIELDS,
    PAYMENT_FIELDS,
    TRANSACTION_EVENT,
    pick,
)
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN

ORDER_LINE_KEY = ["order_key", "product_key"]
_EVENT_ORDER_COLUMNS = ["event_id", "position"]
_AMOUNT_COLUMNS = ["bonus_payment", "bonus_grant"]
_COLUMN_RENAMES = {"id": "event_id", "user_id": "account_id", "order_id": "order_key"}


def parse_events(outbox: DataFrame, event_types: list[str], *fields: str) -> DataFrame:
    """Filter events by type and parse the given payload fields into typed columns.

    Renames `id` to `event_id`, `user_id` to `account_id` and `order_id` to `order_key`.
    """
    events = outbox.where(F.col("event_type").isin(event_types))
    return parse_json_fields(
        events, "event_value", pick(EVENT_FIELDS, *fields)
    ).withColumnsRenamed(_COLUMN_RENAMES)


def explode_payment_entries(outbox: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `product_payments` entry of each transaction, with the given typed fields.

    A transaction without entries produces one row with a null `position`.
    """
    return _explode_entries(_parse_transactions(outbox, "user_id"), *fields)


def build_payment_rows(staged_events: DataFrame) -> DataFrame:
    """Return the latest valid payment for each order and product, plus all invalid entries.

    The bonus system corrects a payment by resending it, so entries are deduplicated to the latest
    one and never summed. An invalid entry never supersedes another entry.

    For large inputs, only the entries of orders that may contain duplicates are shuffled.
    """
    transactions = _parse_transactions(staged_events)
    dedup_keys = [*ORDER_LINE_KEY, INVALID_ROW_ID_COLUMN]
    if not is_large_scan(staged_events):
        return latest(
            _get_keyed_entries(transactions), dedup_keys, _EVENT_ORDER_COLUMNS
        )
    duplicate_filter = _build_duplicate_order_filter(transactions)
    possible_duplicates = _get_keyed_entries(
        filter_bloom_matches(transactions, duplicate_filter, ["order_key"])
    )
    unique_entries = _get_keyed_entries(
        filter_bloom_misses(transactions, duplicate_filter, ["order_key"])
    )
    return latest(possible_duplicates, dedup_keys, _EVENT_ORDER_COLUMNS).unionByName(
        unique_entries
    )


def get_effective_payments(outbox: DataFrame, *columns: str) -> DataFrame:
    """Compute the valid rows of `build_payment_rows` directly from the outbox.

    `columns` may include the event's `event_ts` and `account_id`.
    """
    events = filter_valid(event_rows(outbox.where(id_in_scope())))
    entries = filter_valid(_validate_entries(_parse_transactions(events, "user_id")))
    entries = entries.select(
        *ORDER_LINE_KEY, *_EVENT_ORDER_COLUMNS, *columns, *_AMOUNT_COLUMNS
    )
    return latest(entries, ORDER_LINE_KEY, _EVENT_ORDER_COLUMNS).drop("position")


def _parse_transactions(outbox: DataFrame, *fields: str) -> DataFrame:
    return parse_events(
        outbox, [TRANSACTION_EVENT], *fields, "order_id", "product_payments"
    )


def _explode_entries(transactions: DataFrame, *fields: str) -> DataFrame:
    event_columns = ("event_id", "event_ts", "account_id", "order_key")
    entries = transactions.withColumn(
        "well_formed", all_not_null(DOCUMENT_COLUMN)
    ).select(
        *(name for name in event_columns if name in transactions.columns),
        "well_formed",
        F.posexplode_outer("product_payments").alias("position", "entry"),
    )
    parsed = extract_fields(entries, "entry", pick(PAYMENT_FIELDS, *fields))
    return parsed.drop("entry").withColumnRenamed("product_id", "product_key")


def _build_duplicate_order_filter(transactions: DataFrame) -> DataFrame:
    """Build a Bloom filter of orders with multiple transactions or a duplicate product in one."""
    product_ids_expr = (
        "transform(product_payments, x -> try_variant_get(x, '$.product_id', 'string'))"
    )
    repeat_count_expr = (
        f"if(size(array_distinct({product_ids_expr})) < size(product_payments), 2, 1)"
    )
    order_keys = transactions.selectExpr(
        f"explode(array_repeat(order_key, {repeat_count_expr})) as order_key"
    )
    return build_duplicate_key_filter(order_keys, ["order_key"])


def _get_keyed_entries(transactions: DataFrame) -> DataFrame:
    invalid_row_id = F.when(
        ~F.expr(IS_VALID), F.concat_ws("/", *_EVENT_ORDER_COLUMNS)
    ).alias(INVALID_ROW_ID_COLUMN)
    return _validate_entries(transactions).select(
        *ORDER_LINE_KEY,
        *_EVENT_ORDER_COLUMNS,
        *_AMOUNT_COLUMNS,
        ERRORS_COLUMN,
        invalid_row_id,
    )


def _validate_entries(transactions: DataFrame) -> DataFrame:
    entries = _explode_entries(transactions, "product_id", *_AMOUNT_COLUMNS)
    entries = validate_rows(
        entries,
        not_null_rules(*ORDER_LINE_KEY, *_AMOUNT_COLUMNS),
        only_if="position is not null",
    )
    has_payments_rule = "not well_formed or position is not null"
    return validate_rows(
        entries, {"malformed event": "well_formed", "no payments": has_payments_rule}
    )
