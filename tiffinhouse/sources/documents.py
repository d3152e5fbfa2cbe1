"""Read full documents, applying declared field types and preserving undeclared fields."""

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tiffinhouse.functions.json_fields import parse_json_fields, to_sorted_json
from tiffinhouse.sources.schemas import READ_LOG_COLUMNS, to_ddl, pick

# Columns added to logs of JSON strings: the canonical JSON, and whether it matches the schema.
RAW_JSON_COLUMN = "_whole_json"
PARSEABLE_COLUMN = "_readable"

_FRACTIONAL_SECONDS_PATTERN = r'([{{,]"(?:{names})":"[0-9-]{{10}} [0-9:]{{8}})\.[0-9]+"'


def merge_schemas(declared: Mapping[str, str], inferred: StructType) -> StructType:
    """Recursively extend the declared schema with the fields found only in `inferred`."""
    return _merge_types(StructType.fromDDL(to_ddl(declared)), inferred)


def infer_merged_schema(
    spark: SparkSession, path: str, declared: Mapping[str, str]
) -> StructType:
    """Extend the declared schema with extra fields from any of the Parquet files at `path`."""
    try:
        inferred = (
            spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(path)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        inferred = StructType()
    return merge_schemas(declared, inferred)


def parse_json_documents(
    log_df: DataFrame, json_column: str, declared: Mapping[str, str]
) -> DataFrame:
    """Convert a read log with JSON documents in `json_column` to the staging input format.

    Each version keeps exactly its own fields. The JSON is canonicalized as for typed documents:
    keys are sorted and declared timestamps are truncated to seconds. As with any document, one
    without a parseable `update_ts` is never loaded.
    """
    timestamp_names = "|".join(
        _iter_timestamp_fields(StructType.fromDDL(to_ddl(declared)))
    )
    sorted_json = to_sorted_json(json_column, parsed_if="update_ts")
    canonical_json = F.regexp_replace(
        sorted_json, _FRACTIONAL_SECONDS_PATTERN.format(names=timestamp_names), '$1"'
    )
    parsed_df = parse_json_fields(
        log_df.select(*READ_LOG_COLUMNS, json_column),
        json_column,
        pick(declared, "_id", "update_ts"),
    )
    documents_df = parsed_df.select(
        *READ_LOG_COLUMNS, "_id", "update_ts", canonical_json.alias(RAW_JSON_COLUMN)
    )
    json_options = {"columnNameOfCorruptRecord": "_misfit"}
    typed_document = F.from_json(
        RAW_JSON_COLUMN, to_ddl({**declared, "_misfit": "string"}), json_options
    )
    return documents_df.withColumn(PARSEABLE_COLUMN, typed_document["_misfit"].isNull())


def _merge_types(declared: DataType, inferred: DataType | None) -> DataType:
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(_merge_types(declared.elementType, inferred.elementType))
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        extra_fields = {field.name.lower(): field for field in inferred}
        merged_fields = []
        for field in declared:
            match = extra_fields.pop(field.name.lower(), None)
            merged_fields.append(
                StructField(
                    field.name, _merge_types(field.dataType, match and match.dataType)
                )
            )
        return StructType([*merged_fields, *extra_fields.values()])
    return declared


def _iter_timestamp_fields(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_timestamp_fields(data_type.elementType)
    for field in data_type if isinstance(data_type, StructType) else ():
        if isinstance(field.dataType, TimestampNTZType):
            yield field.name
        yield from _iter_timestamp_fields(field.dataType)
