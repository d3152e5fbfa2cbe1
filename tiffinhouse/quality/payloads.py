"""Data quality checks on raw source data, before it is modelled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.json_fields import (
    DOCUMENT_COLUMN,
    extract_raw_scalar,
    json_type,
    parse_objects,
    parse_json_fields,
)
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.operators.joins import lookup_join, union_all
from tiffinhouse.operators.running import compute_running_aggregates
from tiffinhouse.sources.cursor_scans import INITIAL_CURSOR_TS
from tiffinhouse.sources.extracts import API_TABLES, DOCUMENT_TABLES, Sources
from tiffinhouse.sources.schemas import (
    DELIVERY_DETAILS,
    DELIVERY_FIELDS,
    DELIVERY_MEASURES,
    pick,
)

REQUIRED_FIELDS = pick(
    DELIVERY_FIELDS, "delivery_id", *DELIVERY_DETAILS, *DELIVERY_MEASURES
)


def enforce_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per malformed delivery record or missing or unparseable required field."""
    records = Sources.in_folder(spark, source_dir)["delivery_records"]
    parsed = parse_json_fields(records, "payload", REQUIRED_FIELDS)
    invalid = parsed.where(
        F.greatest(*(F.col(name).isNull() for name in REQUIRED_FIELDS))
    )

    malformed = F.array(
        _violation_struct("payload", F.lit("malformed"), F.lit(None).cast("string"))
    )
    field_violations = F.array(*map(_field_violation, REQUIRED_FIELDS))
    violations = invalid.select(
        "read_seq",
        F.col("delivery_id").alias("delivery_key"),
        F.inline(
            F.when(F.col(DOCUMENT_COLUMN).isNull(), malformed).otherwise(
                field_violations
            )
        ),
    )
    # Deduplicate repeated reads last, since there are far fewer violations than input records.
    return (
        violations.dropna(subset=["problem"])
        .select("read_seq", "field", "problem", "delivery_key", "raw_value")
        .distinct()
    )


def payload_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count API records by top-level field and JSON type, with first and last read times."""
    records = _union_source_tables(
        Sources.in_folder(spark, source_dir), API_TABLES, "*"
    )
    entries = F.map_entries(F.col(DOCUMENT_COLUMN).cast("map<string, variant>"))
    schema = F.transform(
        entries, lambda entry: F.struct(entry["key"], json_type(entry["value"]))
    )
    # Deduplicate repeated reads on the extracted schemas, which are far smaller than the payloads.
    payload_schemas = parse_objects(records, "payload").select(
        "source_table", "read_seq", "read_at", schema.alias("shape")
    )
    fields = payload_schemas.distinct().select(
        "*", F.inline("shape").alias("field", "json_type")
    )
    return fields.groupBy("source_table", "field", "json_type").agg(
        F.count("*").alias("records"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )


def documents_behind_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return documents whose latest version arrived after the timestamp cursor had passed it."""
    sources = Sources.in_folder(spark, source_dir)
    columns = ("_id", "update_ts", "read_at")
    reads = _union_source_tables(sources, DOCUMENT_TABLES, *columns).where(
        all_not_null(*columns)
    )

    negated_read_at = timestamp_literal(INITIAL_CURSOR_TS) - F.col("read_at")
    latest_versions = reads.groupBy(
        "source_table", F.col("_id").alias("object_id")
    ).agg(
        F.max("update_ts").alias("update_ts"),
        F.max_by("read_at", F.struct("update_ts", negated_read_at)).alias(
            "first_read_at"
        ),
    )
    cursors = compute_running_aggregates(
        reads, ["source_table"], "read_at", {"update_ts": F.max}, inclusive=False
    )
    cursors = cursors.select(
        "source_table",
        F.col("read_at").alias("first_read_at"),
        F.greatest("update_ts", timestamp_literal(INITIAL_CURSOR_TS)).alias(
            "cursor_ts"
        ),
    )
    with_cursor = lookup_join(latest_versions, cursors, "source_table", "first_read_at")
    return with_cursor.where(F.col("update_ts") <= F.col("cursor_ts"))


def arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count changes by days until their first read, to help decide when a period can be closed.

    A change is a document version (event time `update_ts`) or a delivery with a new rating or new
    amounts (event time `order_ts`). `share_arrived` is the cumulative fraction of the source's
    changes with at most that lag.
    """
    sources = Sources.in_folder(spark, source_dir)
    documents = _union_source_tables(
        sources, DOCUMENT_TABLES, "_id", "update_ts", "read_at"
    )
    fields = pick(DELIVERY_FIELDS, "delivery_id", "order_ts", *DELIVERY_MEASURES)
    deliveries = parse_json_fields(
        sources["delivery_records"], "payload", fields
    ).selectExpr(
        "'delivery_records' as source_table",
        "delivery_id as _id",
        "order_ts as update_ts",
        "read_at",
        *DELIVERY_MEASURES,
    )
    changes = (
        union_all([documents, deliveries])
        .where(all_not_null("_id", "update_ts"))
        .groupBy("source_table", "_id", "update_ts", *DELIVERY_MEASURES)
        .agg(F.min("read_at").alias("read_at"))
    )
    lag_days = F.expr("greatest(datediff(date(read_at), date(update_ts)), 0)").alias(
        "lag_days"
    )
    lags = changes.groupBy("source_table", lag_days).agg(F.count("*").alias("changes"))
    source_window = Window.partitionBy("source_table")
    running_total = F.sum("changes").over(source_window.orderBy("lag_days"))
    return lags.withColumn(
        "share_arrived", running_total / F.sum("changes").over(source_window)
    )


def _union_source_tables(
    sources: Sources, tables: tuple[str, ...], *columns: str
) -> DataFrame:
    return union_all(
        sources[name].select(F.lit(name).alias("source_table"), *columns)
        for name in tables
    )


def _violation_struct(field: str, problem: Column, raw_value: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        problem.alias("problem"),
        raw_value.alias("raw_value"),
    )


def _field_violation(name: str) -> Column:
    is_missing = F.try_variant_get(DOCUMENT_COLUMN, f"$.{name}", "string").isNull()
    is_unparseable = F.col(name).isNull() & ~is_missing
    problem = F.when(is_missing, "missing").when(is_unparseable, "unreadable")
    return _violation_struct(
        name, problem, F.when(is_unparseable, extract_raw_scalar("payload", name))
    )
