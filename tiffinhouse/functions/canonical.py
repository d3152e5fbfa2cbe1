"""Canonical JSON serialisation of nested rows: equal documents produce identical bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_WRITER_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Matches from the end of the previous match through the next colon or comma outside a string.
_NEXT_SEPARATOR_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:]'

# Control characters that have no short escape sequence and whose hex code ends in a letter.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def to_compact_json(schema: StructType) -> Column:
    """Serialise the columns in `schema` as a single JSON object without whitespace.

    Keys are sorted recursively, array order is preserved, nulls are included, non-ASCII text is
    not escaped, and timestamps are truncated to seconds.
    """
    return struct_to_json(F.struct(*schema.names), schema)


def struct_to_json(struct_col: Column, schema: StructType) -> Column:
    """Serialise the struct fields listed in `schema`, in the same format as `to_compact_json`."""
    return F.to_json(_sort_struct_fields(struct_col, schema), _WRITER_OPTIONS)


def to_spaced_json(schema: StructType) -> Column:
    """Serialise like `to_compact_json`, with a space after each separator and lowercase hex escapes.

    This matches the output of Python's `json` module, so checksums computed in Python still match.
    """
    text = F.regexp_replace(to_compact_json(schema), _NEXT_SEPARATOR_PATTERN, "$0 ")
    return F.transform(F.array(text), _lowercase_hex_escapes)[0]


def _sort_struct_fields(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        sorted_values = [
            _sort_struct_fields(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        ]
        return F.when(value.isNotNull(), F.struct(*sorted_values))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _sort_struct_fields(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = F.array_sort(F.map_keys(value))
        sorted_values = F.transform(
            keys, lambda key: _sort_struct_fields(value[key], data_type.valueType)
        )
        return F.map_from_arrays(keys, sorted_values)
    return value


def _lowercase_hex_escapes(text: Column) -> Column:
    # First mask escaped backslashes with a placeholder that never appears unescaped in JSON.
    escaped_backslash = F.lit("\\\\")
    placeholder = F.lit("\x01")
    normalized = F.replace(text, escaped_backslash, placeholder)
    for code in _HEX_LETTER_CONTROL_CODES:
        normalized = F.replace(
            normalized, F.lit(f"\\u{code:04X}"), F.lit(f"\\u{code:04x}")
        )
    return F.when(
        text.contains("\\u00"), F.replace(normalized, placeholder, escaped_backslash)
    ).otherwise(text)
