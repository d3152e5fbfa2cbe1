"""Tests for JSON parsing and serialization, and for timestamp and money functions."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, create_df, make_item, read_source, rows
from tiffinhouse.functions import times
from tiffinhouse.functions.canonical import to_compact_json, to_spaced_json
from tiffinhouse.functions.json_fields import (
    VARIANT_ARRAY_TYPE,
    extract_raw_scalar,
    extract_fields,
    parse_json_fields,
    to_sorted_json,
)
from tiffinhouse.functions.money import MONEY_TYPE, basket_value
from tiffinhouse.queries.scans import canonical_json
from tiffinhouse.sources.schemas import ORDER_SCHEMA

# Raw JSON values and their expected parsed values per data type. Many are deliberately invalid.
PARSE_CASES_BY_TYPE = {
    "int": {
        "5": 5,
        '"5"': 5,
        '"-007"': -7,
        "2147483647": 2147483647,
        "2147483648": None,
        **dict.fromkeys(["5.0", "5e0", '"+5"', '" 5"', '"5\\n"', '"٥"', "true", "[5]"]),
    },
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        '""': None,
    },
    MONEY_TYPE: {
        "12345678901.005": Decimal("12345678901.01"),
        '"-0.005"': Decimal("-0.01"),
        "0.00499999999999999999": Decimal("0.00"),
        "999999999999.994": Decimal("999999999999.99"),
        "7": Decimal(7),
        **dict.fromkeys([f"1.{'0' * 40}1", f'"1.{"0" * 40}1"'], Decimal(1)),
        f"-999999999999.994{'9' * 24}": Decimal("-999999999999.99"),
        f"0.004{'9' * 300}": Decimal(0),
        f"1.{'0' * 40}e1": None,
        **dict.fromkeys(
            ["999999999999.995", "1e3", '"1e3"', '"1,50"', '"1 200"', '"NaN"', "null"]
        ),
    },
    times.TIMESTAMP_TYPE: {
        '"2022-03-13 02:30:00"': parse_timestamp("2022-03-13 02:30:00"),
        '"2022-01-01 00:00:00.000001"': parse_timestamp("2022-01-01 00:00:00.000001"),
        '"2022-01-01 00:00:00.0000001"': None,
        '"2022-02-30 00:00:00"': None,
        '"2022-01-01 24:00:00"': None,
        '"2022-01-01T00:00:00"': None,
        '"2022-01-01"': None,
        "1640995200": None,
    },
    "string": {
        '" \\u0429\\n"': " Щ\n",
        '""': "",
        '"null"': "null",
        '"{\\"a\\": 1}"': '{"a": 1}',
        "12": "12",
        "false": "false",
        **dict.fromkeys(["null", '{"a": 1}', "[]"]),
    },
}

# Synthetic inputs that are not exactly one valid JSON object.
MALFORMED_JSON = [
    *(None, "", " ", "null", "7", '"a"', '[{"a": 1}]', "<html>"),
    *('{"a": 1', '{"a": 1,}', "{'a': 1}"),
    *(
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "x\ny"}',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
    ),
    *('{"a": 1}, {"a": 2}', '{"a": 1}, 0]'),
]


def create_text_df(spark, values):
    return create_df(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("kind", PARSE_CASES_BY_TYPE)
def test_parse_json_fields_casts_strictly(spark, kind):
    expected = {
        f'{{"a": {raw}}}': parsed for raw, parsed in PARSE_CASES_BY_TYPE[kind].items()
    }
    parsed_df = parse_json_fields(create_text_df(spark, expected), "text", {"a": kind})
    assert dict(parsed_df.select("text", "a").collect()) == expected


def test_malformed_json_parses_to_null(spark):
    parsed_df = parse_json_fields(
        create_text_df(spark, MALFORMED_JSON), "text", {"a": "int"}
    )
    assert rows(parsed_df.where("document is not null or a is not null"), "text") == []


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    values = ['\n {"a": 1, "a": 2} ', '{"a": 1, "a": null}', '{"A": 1}']
    parsed_df = parse_json_fields(create_text_df(spark, values), "text", {"a": "int"})
    assert [row.a for row in parsed_df.collect()] == [2, None, None]


def test_parsing_fuzzed_payloads_matches_python_json(spark):
    # Synthetic data: fuzz one valid payload by replacing a few characters at random.
    valid_payload = (
        '{"id": "a\\u0429", "n": -15, "x": [{"n": 2}, null], "sum": 120.505, "n": "40"}'
    )
    rng, fuzzed_payloads = random.Random(5), set()
    while len(fuzzed_payloads) < 20_000:
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*'{}[]",:\\ .-05n\n\té', "", "0,"]
            )
        fuzzed_payloads.add("".join(chars))

    def parse_with_python(text: str) -> tuple:
        try:
            document = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return False, None, None, None
        raw_id, raw_int, amount = (document.get(name) for name in ("id", "n", "sum"))
        is_valid_amount = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", str(amount))
        return (
            True,
            raw_id if isinstance(raw_id, str) else None,
            int(raw_int) if re.fullmatch("-?[0-9]+", str(raw_int)) else None,
            (
                Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
                if is_valid_amount
                else None
            ),
        )

    fields = {"id": "string", "n": "int", "sum": MONEY_TYPE}
    parsed_df = parse_json_fields(
        create_text_df(spark, fuzzed_payloads), "text", fields
    )
    reparsed_df = parse_json_fields(
        parsed_df.select("text", to_sorted_json("text").alias("again")), "again", fields
    )
    for result_df in (parsed_df, reparsed_df):
        for text, *actual in result_df.selectExpr(
            "text", "document is not null", *fields
        ).collect():
            assert tuple(actual) == parse_with_python(text), text


def test_invalid_array_element_does_not_affect_other_elements(spark):
    source_df = create_text_df(spark, ['{"a": [1, {"b": 2}, null, [3], {"b": "4"}]}'])
    parsed_df = parse_json_fields(source_df, "text", {"a": VARIANT_ARRAY_TYPE})
    elements_df = extract_fields(
        parsed_df.select(F.posexplode("a")), "col", {"b": "int"}
    )
    assert rows(elements_df, "pos", "b") == [
        (0, None),
        (1, 2),
        (2, None),
        (3, None),
        (4, 4),
    ]


def test_to_sorted_json_preserves_fields_and_numeric_types(spark):
    huge_int = "1" * 45
    expected = {
        '{"b": {"z": [2, 1], "y": null}, "a": "\\u0429"}': '{"a":"Щ","b":{"y":null,"z":[2,1]}}',
        '{"b": 5.0, "a": "5.0, \\"1e3}"}': '{"a":"5.0, \\"1e3}","b":5.0}',
        '{"a": [-1E999]}': '{"a":[-1E999]}',
        f'{{"a": {huge_int}}}': f'{{"a":{huge_int}}}',
        '{"a": 5.0,': None,
    }
    parsed_df = parse_json_fields(
        create_text_df(spark, expected), "text", {"a": "string"}
    )
    assert dict(parsed_df.select("text", to_sorted_json("text")).collect()) == expected


def test_extract_raw_scalar_preserves_original_text(spark):
    expected = {
        '{"a": 4.50}': "4.50",
        '{"a": "five"}': "five",
        '{"a": [1]}': None,
        "{}": None,
    }
    result_df = create_text_df(spark, expected).select(
        "text", extract_raw_scalar("text", "a")
    )
    assert dict(result_df.collect()) == expected


def test_to_spaced_json_matches_python_escaping(spark):
    values = [chr(code) for code in range(160)]
    values += ["\\u001F\x1f", '\\", "a": ', "🍵\u2028", "x" * 10**6]
    values.append('",:\\' * 10**5)
    source_df = create_text_df(spark, values)
    serialized = dict(
        source_df.select("text", to_spaced_json(source_df.schema)).collect()
    )
    assert serialized == {
        value: json.dumps({"text": value}, ensure_ascii=False) for value in values
    }


def test_to_compact_json_sorts_map_and_struct_keys(spark):
    source_df = spark.sql(
        "select map('b', named_struct('z', 1, 'y', 2), 'a', null) as m, 1 as k"
    )
    assert rows(source_df.select(to_compact_json(source_df.schema))) == [
        ('{"k":1,"m":{"a":null,"b":{"y":2,"z":1}}}',)
    ]


def test_canonical_json_matches_reference_serialization(spark, dirty_dir, data_dir):
    def serialize(value) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ", ".join(
                    f'"{key}": {serialize(value[key])}' for key in sorted(value)
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ", ".join(map(serialize, value)) + "]"
        if isinstance(value, datetime):
            return f'"{value:%Y-%m-%d %H:%M:%S}"'
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False)
        )

    for source_dir in (dirty_dir, str(data_dir / "sf0.01")):
        expected = {
            (
                order["read_seq"],
                order["_id"],
                serialize({name: order[name] for name in ORDER_SCHEMA}),
            )
            for order in read_source(source_dir, "order_docs")
        }
        assert rows(canonical_json(spark, source_dir)) == sorted(expected)


@pytest.mark.parametrize("second", ["2022-03-13 02:29:59", "1969-12-31 23:29:59"])
def test_timestamps_are_floored_without_time_zone_conversion(spark, second):
    source_df = create_df(
        spark, "t timestamp_ntz", [(parse_timestamp(f"{second}.999999"),)]
    )
    truncated_df = source_df.select(
        times.truncate_to_second("t"),
        times.period_start("t", 15 * times.SECONDS_PER_MINUTE),
        times.format_timestamp(source_df.t),
        times.format_time_of_day(source_df.t),
    )
    assert rows(truncated_df) == [
        (
            parse_timestamp(second),
            parse_timestamp(second).replace(minute=15, second=0),
            second,
            second[11:],
        )
    ]


def test_basket_value_skips_incomplete_items(spark):
    incomplete_items = [make_item("c", None, 9), make_item("d", 1, None), None]
    all_items = [
        make_item("a", 3, "0.10"),
        make_item("b", -1, "0.05"),
        *incomplete_items,
    ]
    baskets_df = create_df(
        spark,
        f"order_items {ORDER_SCHEMA['order_items']}",
        [(all_items,), ([],), (None,)],
    )
    assert rows(baskets_df.select(basket_value())) == [(0,), (0,), (Decimal("0.25"),)]
