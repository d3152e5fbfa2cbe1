"""Transform source rows into staging rows: one per key, with any validation errors attached."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.canonical import struct_to_json
from tiffinhouse.functions.json_fields import (
    DOCUMENT_COLUMN,
    parse_json_fields,
    to_sorted_json,
)
from tiffinhouse.functions.money import coalesce_zero
from tiffinhouse.model.documents import get_latest_documents
from tiffinhouse.operators.constraints import IS_VALID, validate_rows, not_null_rules
from tiffinhouse.operators.versions import latest, latest_of_mostly_single
from tiffinhouse.runtime.partitioning import is_large_scan
from tiffinhouse.sources.documents import PARSEABLE_COLUMN, RAW_JSON_COLUMN
from tiffinhouse.sources.schemas import (
    COURIER_FIELDS,
    DELIVERY_FIELDS,
    READ_LOG_COLUMNS,
    pick,
)
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN


def rank_rows(ranks: DataFrame) -> DataFrame:
    """Fill null measures with 0, then check that each rank has a name and no negative measures."""
    measures = ("bonus_percent", "min_payment_threshold")
    filled = ranks.withColumns({name: coalesce_zero(name) for name in measures})
    return validate_rows(
        filled,
        not_null_rules("name") | {f"negative {m}": f"{m} >= 0" for m in measures},
    )


def account_rows(accounts: DataFrame) -> DataFrame:
    return validate_rows(accounts, not_null_rules("order_user_id"))


def event_rows(events: DataFrame) -> DataFrame:
    """Validate required event columns. Payloads pass through unchanged, even if not valid JSON."""
    return validate_rows(
        events, not_null_rules("event_ts", "event_type", "event_value")
    )


def document_rows(documents: DataFrame) -> DataFrame:
    """Return the latest version of each document, with all its fields, as a JSON string.

    A document ingested as raw JSON is marked invalid if a field does not match its declared type.
    """
    envelope_columns = F.col("_id").alias("object_id"), "update_ts", "read_seq"
    if RAW_JSON_COLUMN in documents.columns:
        latest_docs = get_latest_documents(documents, RAW_JSON_COLUMN, PARSEABLE_COLUMN)
        staged = latest_docs.select(
            *envelope_columns,
            F.col(RAW_JSON_COLUMN).alias("object_value"),
            PARSEABLE_COLUMN,
        )
        return validate_rows(staged, {"field of the wrong type": PARSEABLE_COLUMN})
    latest_docs = get_latest_documents(
        documents, F.struct("*").alias("content"), wide=True
    )
    document_json = struct_to_json(
        F.col("content"), documents.drop(*READ_LOG_COLUMNS).schema
    )
    return latest_docs.select(*envelope_columns, document_json.alias("object_value"))


def courier_rows(records: DataFrame) -> DataFrame:
    """Return the latest record for each courier."""
    return _get_latest_records(records, "_id", pick(COURIER_FIELDS, "_id"))


def delivery_rows(records: DataFrame, micro_batch: bool = False) -> DataFrame:
    """Return the latest record for each delivery, with its `order_ts`.

    If that record has no parseable `order_ts`, it cannot be assigned to a week and is marked invalid.
    It keeps its key in quarantine so that an older, late-arriving record cannot replace it.
    """
    fields = pick(DELIVERY_FIELDS, "delivery_id", "order_ts")
    latest_records = _get_latest_records(
        records, "delivery_id", fields, is_large_scan(records, micro_batch)
    )
    return validate_rows(latest_records, not_null_rules("order_ts"), only_if=IS_VALID)


def _get_latest_records(
    records: DataFrame, key: str, fields: Mapping[str, str], mostly_unique: bool = False
) -> DataFrame:
    parsed = parse_json_fields(
        records.select("read_seq", "payload"), "payload", fields
    ).select(
        *fields,
        "read_seq",
        F.when(F.col(key).isNull(), F.col("read_seq")).alias(INVALID_ROW_ID_COLUMN),
        F.col(DOCUMENT_COLUMN).isNotNull().alias("well_formed"),
        # Malformed payloads are quarantined unchanged.
        F.coalesce(to_sorted_json("payload"), "payload").alias("object_value"),
    )
    deduplicate = latest_of_mostly_single if mostly_unique else latest
    latest_records = deduplicate(parsed, [key, INVALID_ROW_ID_COLUMN], ["read_seq"])
    latest_records = validate_rows(
        latest_records, {"malformed payload": "well_formed"}
    ).drop("well_formed")
    return validate_rows(
        latest_records, not_null_rules(key), only_if=IS_VALID
    ).withColumnRenamed(key, "object_id")
