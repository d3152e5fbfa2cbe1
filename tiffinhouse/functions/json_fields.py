"""Strict, typed parsing of JSON from upstream systems.

A field is null if it is missing, JSON null or invalid for its declared type, or if the input is
not exactly one well-formed JSON object. Numbers may be quoted, and any scalar is a valid string.

The input is parsed as a variant because `from_json` would convert large amounts via double,
parse "1,50" as 150, and discard an entire array if one element does not match the schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TYPE
from tiffinhouse.functions.times import TIMESTAMP_TYPE
from tiffinhouse.runtime.partitioning import spread

DOCUMENT_COLUMN = "document"
VARIANT_ARRAY_TYPE = "array<variant>"

_WRAPPED_COLUMN = "_wrapped"

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# Matches from the end of the previous match through the next number outside a string.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
# Matches the end of a number that changes type or loses precision as a variant: 5.0, 5e0, 39 digits.
_LOSSY_NUMBER_PATTERN = r"[0-9](?:\.0++|[eE][+-]?[0-9]++|[0-9.]{38})\s*+[,}\]]"
# An amount with over 38 digits that still fits after rounding has at least 27 fractional digits.
_LONG_FRACTION_PATTERN = r"\.[0-9]{27,}+"
_LONG_DECIMAL_PATTERN = rf"-?(?:0|[1-9][0-9]*+){_LONG_FRACTION_PATTERN}(?=\s*+[,}}\]])"
_NEXT_LONG_DECIMAL_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_DECIMAL_PATTERN})[-+.0-9eE]++)*+)({_LONG_DECIMAL_PATTERN})'
_NUMBER_MARKER = r"\\u0000#"


def parse_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse `json_col` and add a column for each entry in `fields` (name to type).

    Also adds `document`, the parsed object, which is null for malformed JSON.
    """
    if {MONEY_TYPE, VARIANT_ARRAY_TYPE} & set(fields.values()):
        # Quote very long decimals to keep them exact; a variant would store them as doubles.
        quoted_sql = (
            f"""regexp_replace({json_col}, r'{_NEXT_LONG_DECIMAL_PATTERN}', '$1"$2"')"""
        )
        json_col = f"if({json_col} rlike r'{_LONG_FRACTION_PATTERN}', {quoted_sql}, {json_col})"
    return _unwrap_document(
        extract_fields(
            _parse_wrapped(df, json_col), _WRAPPED_COLUMN, fields, root="$[0]"
        )
    )


def parse_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into the variant column `document`; null unless it is exactly one JSON object."""
    return _unwrap_document(_parse_wrapped(df, json_col))


def extract_fields(
    df: DataFrame, variant_col: str, fields: Mapping[str, str], root: str = "$"
) -> DataFrame:
    """Extract `fields` (name to type) as columns from the object at path `root` in `variant_col`."""
    variant_args = {name: f"{variant_col}, '{root}.{name}'" for name in fields}
    text_cols = {
        f"_{name}_text": name
        for name, data_type in fields.items()
        if data_type != VARIANT_ARRAY_TYPE
    }
    df = df.selectExpr(
        "*",
        *(
            f"try_variant_get({variant_args[name]}, 'string') as {alias}"
            for alias, name in text_cols.items()
        ),
    )
    field_exprs = {
        name: _typed_field_sql(variant_args[name], name, data_type)
        for name, data_type in fields.items()
    }
    return _evaluate_once(df, field_exprs).drop(*text_cols)


def to_sorted_json(json_col: str, parsed_if: str = DOCUMENT_COLUMN) -> Column:
    """Serialise all fields of `document` to JSON, with keys sorted recursively.

    Where the `parsed_if` column is not null, the output parses to exactly the same values as
    `json_col`, the source of `document`. An extracted field is cheaper to null-check than `document`.
    """
    has_lossy_number = F.col(parsed_if).isNotNull() & F.col(json_col).rlike(
        _LOSSY_NUMBER_PATTERN
    )
    return F.when(
        has_lossy_number, _to_json_without_markers(_parse_with_number_markers(json_col))
    ).otherwise(F.to_json(DOCUMENT_COLUMN))


def posexplode_json_array(json_col: str) -> Column:
    """Explode a JSON array into each element's position and JSON string. Fails on non-array input."""
    return F.posexplode(
        F.transform(
            F.variant_get(
                _parse_with_number_markers(json_col), "$", VARIANT_ARRAY_TYPE
            ),
            _to_json_without_markers,
        )
    )


def extract_raw_scalar(json_col: str, field_name: str) -> Column:
    """Extract a scalar field verbatim as an unquoted string; null for non-scalar fields."""
    document = F.try_parse_json(
        F.regexp_replace(json_col, _NEXT_NUMBER_PATTERN, '$1"$2"')
    )
    value = F.try_variant_get(document, f"$.{field_name}", "variant")
    return F.when(~json_type(value).isin("object", "array"), value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "object", "array"), type_name)
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number")
    )


def _parse_wrapped(df: DataFrame, json_expr: str) -> DataFrame:
    """Add a variant array with the parsed object first; null unless the input is exactly one object."""
    # The parser stops after the first value. Parsing `[json, sentinel]` forces it to read all input.
    parse_sql = "try_parse_json('[' || _text || ',' || xxhash64(_text) || ']')"
    parsed_df = _evaluate_once(
        spread(df).withColumn("_text", F.expr(json_expr)), {"_listed": parse_sql}
    )
    sentinel_check_sql = "try_variant_get(_listed, '$[1]', 'bigint') = xxhash64(_text)"
    validated_sql = (
        f"if({sentinel_check_sql} and _text rlike r'^\\s*\\{{', _listed, null)"
    )
    return parsed_df.withColumn(_WRAPPED_COLUMN, F.expr(validated_sql)).drop(
        "_listed", "_text"
    )


def _unwrap_document(df: DataFrame) -> DataFrame:
    """Unwrap the object into `document`. This rebuilds it, so call it last to allow pruning if unused."""
    return df.withColumn(
        DOCUMENT_COLUMN, F.expr(f"variant_get({_WRAPPED_COLUMN}, '$[0]')")
    ).drop(_WRAPPED_COLUMN)


def _typed_field_sql(variant_args: str, field_name: str, data_type: str) -> str:
    """Build SQL that casts a field to `data_type`, or null if invalid. `variant_args` is "column, path"."""
    if data_type == VARIANT_ARRAY_TYPE:
        return f"try_variant_get({variant_args}, '{VARIANT_ARRAY_TYPE}')"
    text_col = f"_{field_name}_text"
    source_type = f"schema_of_variant(try_variant_get({variant_args}))"
    is_integer = f"{text_col} rlike r'{_INTEGER_PATTERN}' and {source_type} in ('BIGINT', 'STRING')"
    type_checks = {
        "string": f"left({text_col}, 1) not in ('{{', '[') or {source_type} = 'STRING'",
        "int": is_integer,
        "bigint": is_integer,
        MONEY_TYPE: f"{text_col} rlike r'{_DECIMAL_PATTERN}' and {source_type} != 'DOUBLE'",
        TIMESTAMP_TYPE: f"{text_col} rlike r'{_TIMESTAMP_PATTERN}'",
    }
    return f"if({type_checks[data_type]}, try_cast({text_col} as {data_type}), null)"


def _parse_with_number_markers(json_col: str) -> Column:
    """Parse JSON with numbers encoded as marker-prefixed strings to preserve their exact formatting."""
    return F.parse_json(
        F.regexp_replace(json_col, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    )


def _to_json_without_markers(value: Column) -> Column:
    return F.regexp_replace(F.to_json(value), f'"{_NUMBER_MARKER}([-+.0-9eE]+)"', "$1")


def _evaluate_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns through a single-row generator so each expression is evaluated once.

    Catalyst inlines a projected expression into every filter that references it, which would
    re-parse the JSON for each filter. The generator acts as a barrier to this predicate pushdown.
    """
    struct_fields = ", ".join(f"{sql} as `{name}`" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
