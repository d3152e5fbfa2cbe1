"""Tests for the paged API, document dump and live database sources. No test opens a connection."""

import io
import json
import urllib.error
import urllib.request
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader

from tests.support import (
    parse_timestamp,
    courier,
    delivery,
    create_df,
    make_item,
    order,
    restaurant,
    rows,
    make_transaction,
    user,
)
from tiffinhouse import cli
from tiffinhouse.model import tables
from tiffinhouse.plans import live
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.queries.imports import deliveries_in_api, orders_in_dump
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.databases import (
    DocumentDatabase,
    RelationalDatabase,
    as_read_log,
)
from tiffinhouse.sources.dumps import import_dump
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.paged_api import (
    HttpEndpoint,
    PagedApi,
    append_api_snapshot,
    read_records,
)
from tiffinhouse.sources.schemas import BONUS_USERS_SCHEMA, USER_SCHEMA, to_ddl


def make_page_fetcher(
    records: list, page_overrides: dict[int, str | None] | None = None
):
    """Return a fake page fetcher that paginates `records`.

    `page_overrides` maps an offset to its response body, or to None to raise ConnectionError.
    """

    def fetch(parameters):
        assert (parameters["sort"], parameters["sort_direction"]) == ("id", "asc")
        offset = parameters["offset"]
        matching = records
        start = parameters.get("from", "")
        if "to" in parameters:
            matching = [r for r in records if start <= r["order_ts"] < parameters["to"]]
        page = json.dumps(matching[offset : offset + parameters["limit"]])
        page = (page_overrides or {}).get(offset, page)
        if page is None:
            raise ConnectionError
        return page

    return fetch


def ask_spark_instead(database, spark, **options):
    """Stub a JDBC read by running the query with Spark SQL."""
    return spark.sql(options.get("query") or f"select * from {options['dbtable']}")


@pytest.mark.parametrize(
    ("count", "readers"), [(0, 2), (50, 1), (120, 8), (200, 2), (620, 3)]
)
def test_paged_api_reads_each_record_exactly_once(spark, count, readers):
    records = [{"delivery_id": f"d{n:03}", "sum": n + 0.005} for n in range(count)]
    api = PagedApi(make_page_fetcher(records), readers=readers, pages_per_turn=2)
    assert rows(
        deliveries_in_api(spark, api), "delivery_id", "page_offset", "position"
    ) == [(f"d{n:03}", n - n % 50, n % 50) for n in range(count)]


# Synthetic test data: an error page and a truncated page.
@pytest.mark.parametrize(
    ("page", "error", "message"),
    [
        (None, PythonException, "ConnectionError"),
        ("<html>Bad gateway</html>", PythonException, "offset 50 is not a JSON array"),
        ('[{"delivery_id": "d', Py4JJavaError, "MALFORMED_RECORD_IN_PARSING"),
    ],
)
def test_failed_page_fails_job(spark, page, error, message):
    api = PagedApi(make_page_fetcher([{}] * 200, {50: page}), readers=1)
    with pytest.raises(error, match=message):
        read_records(spark, api).collect()


def test_api_snapshots_can_be_staged(spark, warehouse, tmp_path):
    log_path = str(tmp_path / "courier_records.parquet")
    snapshots = {
        "2023-01-02": [{"_id": "c1", "name": "Kim"}, 7, {"_id": "c2", "name": "Old"}],
        "2023-01-09": [{"_id": "c2", "name": "New", "load": 5.0}],
    }
    for run_date, records in snapshots.items():
        append_api_snapshot(
            spark,
            PagedApi(make_page_fetcher(records), readers=2),
            log_path,
            parse_timestamp(run_date),
        )
    refresh(warehouse, Sources.in_folder(spark, str(tmp_path)), [tables.STG_COURIERS])
    assert rows(warehouse.read(tables.STG_COURIERS), "read_seq", "object_value") == [
        (0, '{"_id":"c1","name":"Kim"}'),
        (3, '{"_id":"c2","load":5.0,"name":"New"}'),
    ]


def test_request_includes_window_parameters_and_headers(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    endpoint = HttpEndpoint(
        "https://couriers.invalid/deliveries", {"X-Api-Key": "made-up"}
    )
    assert (
        endpoint(ApiWindow.looking_back(date(2023, 1, 9), lag_days=1).parameters())
        == "[]"
    )
    assert (
        sent_requests[0].selector
        == "/deliveries?from=2023-01-02+00%3A00%3A00&to=2023-01-08+00%3A00%3A00"
    )
    assert sent_requests[0].get_header(
        "X-api-key"
    ) == "made-up" and "made-up" not in repr(endpoint)


@pytest.mark.parametrize(("status", "requests"), [(503, 3), (429, 3), (403, 1)])
def test_retries_only_transient_errors(monkeypatch, status, requests):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise urllib.error.HTTPError(request.full_url, status, "", {}, None)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(urllib.error.HTTPError):
        HttpEndpoint("https://couriers.invalid/couriers", attempts=3, pause_seconds=0)(
            {}
        )
    assert len(sent_requests) == requests


def test_malformed_dump_lines_are_quarantined_verbatim(spark, tmp_path):
    valid_line = '{"_id": "o1", "date": "2022-03-13 02:30:00.000001", "remark": "a\\nb", "order_items": '
    valid_line += '[{"price": 123456789012.34, "quantity": 2}, null]}'
    # Synthetic test data: truncated JSON, non-objects, a schema mismatch and trailing content.
    malformed_lines = [
        '{"_id": "o2", "remark": "x"',
        "oops",
        "null",
        '{"_id": "o3", "order_items": 4}',
    ]
    malformed_lines += ['{"_id": "o4"}{"_id": "o5"}', '{"_id": "o6"}}']
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "part.json").write_text(
        "\n".join([*malformed_lines, "", valid_line])
    )

    orders_df = orders_in_dump(spark, str(tmp_path / "dump"))
    assert rows(
        orders_df, "order_key", "order_ts", "remark", "item_count", "order_value"
    ) == [
        (
            "o1",
            parse_timestamp("2022-03-13 02:30:00.000001"),
            "a\nb",
            2,
            Decimal("246913578024.68"),
        )
    ]
    schema = {"_id": "string", "order_items": "array<struct<quantity: int>>"}
    dump = import_dump(
        spark, str(tmp_path / "dump"), schema, str(tmp_path / "imported")
    )
    assert rows(dump.quarantine) == [(line,) for line in sorted(malformed_lines)]


def test_live_collection_is_staged_incrementally(
    spark, warehouse, empty_dir, monkeypatch
):
    def stage_users(*users):
        monkeypatch.setattr(
            DataFrameReader,
            "load",
            lambda _: create_df(spark, to_ddl(USER_SCHEMA), list(users)),
        )
        users_df = DocumentDatabase("mongodb://orders.invalid", "shop").read(
            spark, "users", USER_SCHEMA
        )
        sources = Sources.in_folder(spark, empty_dir).replacing(
            user_docs=as_read_log(users_df)
        )
        return refresh(warehouse, sources, [tables.DM_USERS])[tables.STG_USERS]

    unchanged_user = ("u1", "Kim", "kim", parse_timestamp("2022-02-01"))
    assert (
        stage_users(unchanged_user, ("u2", "Sam", "old", parse_timestamp("2022-02-01")))
        == 2
    )
    assert (
        stage_users(unchanged_user, ("u2", "Sam", "new", parse_timestamp("2022-02-02")))
        == 1
    )
    assert rows(warehouse.read(tables.DM_USERS), "user_login") == [("kim",), ("new",)]


def test_cli_loads_all_source_systems_idempotently(
    spark, warehouse, extracts, monkeypatch, tmp_path
):
    source_data = Sources.in_folder(
        spark,
        extracts(
            restaurant_docs=[restaurant("r1")],
            user_docs=[user("u1")],
            order_docs=[order("o1", items=[make_item("p1", 2, 100)])],
            bonus_outbox=[make_transaction("o1", p1=(20, 9))],
        ),
    )
    for name in ("ranks", "users", "outbox"):
        source_data[f"bonus_{name}"].createOrReplaceTempView(name)

    def read_collection(self, spark, collection, fields, after):
        return source_data[f"{collection.removesuffix('s')}_docs"].select(*fields)

    monkeypatch.setattr(RelationalDatabase, "_load", ask_spark_instead)
    monkeypatch.setattr(DocumentDatabase, "read", read_collection)
    courier_payload, delivery_payload = (
        json.loads(record["payload"]) for record in (courier("c1"), delivery("d1"))
    )
    fetchers = {
        "couriers": make_page_fetcher([courier_payload]),
        "deliveries": make_page_fetcher([delivery_payload]),
    }
    monkeypatch.setattr(live, "HttpEndpoint", lambda url: fetchers[url])
    settings = {
        "bonus": {"url": "jdbc:none"},
        "orders": {"uri": "mongodb://orders.invalid", "database": "shop"},
        **{name: {"url": name} for name in fetchers},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    command = ["load_from_systems", warehouse.path, str(tmp_path / "settings.json")]

    for _ in range(2):
        cli.main([*command, "--run-date", "2023-01-16"])
        assert rows(
            warehouse.read(tables.SETTLEMENT_REPORT), "restaurant_reward_sum"
        ) == [(130,)]
        assert rows(warehouse.read(tables.COURIER_LEDGER), "courier_reward_sum") == [
            (209.5,)
        ]
        assert (
            max(warehouse.table(spec).snapshot().seq for spec in tables.ALL_TABLES) == 1
        )


def test_poll_backfills_missed_weeks_and_updates_ratings(warehouse):
    def poll(
        run_day: str, rate: int, page_overrides: dict | None = None
    ) -> list[tuple]:
        days = ("01-03", "01-10", "01-17", "02-07")
        deliveries = [
            {"delivery_id": x, "order_ts": f"2023-{x} 12:00:00", "rate": rate}
            for x in days
        ]
        api = PagedApi(make_page_fetcher(deliveries, page_overrides), readers=1)
        live.poll_deliveries(warehouse, api, date.fromisoformat(f"2023-{run_day}"))
        staged = rows(
            warehouse.read(tables.STG_DELIVERIES), "object_id", "object_value"
        )
        return [json.loads(payload)["rate"] for _, payload in staged]

    assert poll("01-09", rate=5) == [5]
    with pytest.raises(PythonException):
        poll("01-30", rate=4, page_overrides={0: None})
    assert poll("01-30", rate=3) == [3, 3, 3]
    assert poll("02-13", rate=2) == [3, 2, 2, 2]


def test_jdbc_read_is_range_partitioned_over_new_ids(spark, monkeypatch):
    load_calls = []

    def fake_load(self, spark, **options):
        load_calls.append(options)
        return ask_spark_instead(self, spark, **options)

    monkeypatch.setattr(RelationalDatabase, "_load", fake_load)
    table = "(select int(id) as id, 'u' as order_user_id from range(10))"
    database = RelationalDatabase("jdbc:none", connections=3)

    accounts_df = database.read(spark, table, BONUS_USERS_SCHEMA, after_id=6)
    assert (
        rows(accounts_df, "id") == [(7,), (8,), (9,)]
        and dict(accounts_df.dtypes) == BONUS_USERS_SCHEMA
    )
    partition_options = {"lowerBound": "7", "upperBound": "10", "numPartitions": "3"}
    assert load_calls[1] == {
        "dbtable": table,
        "partitionColumn": "id",
        **partition_options,
    }
    assert rows(database.read(spark, table, BONUS_USERS_SCHEMA, after_id=9)) == []
