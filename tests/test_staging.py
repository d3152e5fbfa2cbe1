"""Tests for source-to-staging loads: cursors, batches, windows, quarantine and restarts."""

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_timestamp,
    courier,
    delivery,
    create_df,
    read_source,
    rows,
    fail_before_cursor_commit,
    user,
)
from tiffinhouse.model import tables
from tiffinhouse.operators.constraints import ConstraintViolation
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.plans.staging import stage_by_cursor, stage_deliveries
from tiffinhouse.queries.entry_points import load_delivery_system
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.documents import parse_json_documents
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import ORDER_SCHEMA
from tiffinhouse.storage.warehouse import Warehouse


@pytest.fixture
def sources(spark, extracts):
    return lambda **tables: Sources.in_folder(spark, extracts(**tables))


def test_limited_batches_load_whole_table_and_quarantine_invalid_rows(
    warehouse, sources
):
    ranks = [{"id": n, "name": f"Rank {n}"} for n in (1, 2, 4, 8)]
    ranks.append({"id": 9, "bonus_percent": Decimal(-1)})
    inputs = sources(bonus_ranks=ranks)
    spec = tables.STG_BONUS_RANKS
    assert [stage_by_cursor(warehouse, inputs, spec, limit=3) for _ in range(3)] == [
        3,
        2,
        0,
    ]
    assert rows(warehouse.read(spec)) == [(n, f"Rank {n}", 0, 0) for n in (1, 2, 4, 8)]
    assert rows(warehouse.quarantine(spec), "id", "problems") == [
        (9, "missing name; negative bonus_percent")
    ]
    assert warehouse.cursors.get(spec.name) == {"last_loaded_id": 9}


def test_batch_limit_includes_ties_and_cursor_keeps_subsecond_precision(
    warehouse, sources
):
    tied_users = [user(key, "2022-02-01 00:00:00.5") for key in "abc"]
    other_users = [user("d", "2022-02-01 00:00:00.6"), user("e", "2022-01-01")]
    inputs = sources(user_docs=[*tied_users, tied_users[0], *other_users])
    assert [
        stage_by_cursor(warehouse, inputs, tables.STG_USERS, 2) for _ in range(3)
    ] == [3, 1, 0]
    assert rows(warehouse.read(tables.STG_USERS), "object_id") == [
        (key,) for key in "abcd"
    ]


def test_late_arriving_document_is_loaded(warehouse, sources):
    initial_docs = [user("a", "2022-03-01")]
    stage_by_cursor(warehouse, sources(user_docs=initial_docs), tables.STG_USERS)
    late_docs = [
        user(key, "2022-02-01", read_at=parse_timestamp("2022-03-05")) for key in "ab"
    ]
    inputs = sources(user_docs=initial_docs + late_docs)
    assert [stage_by_cursor(warehouse, inputs, tables.STG_USERS) for _ in range(2)] == [
        2,
        0,
    ]
    assert rows(warehouse.read(tables.STG_USERS), "object_id", "update_ts") == [
        ("a", parse_timestamp("2022-03-01")),
        ("b", parse_timestamp("2022-02-01")),
    ]


def test_poll_split_across_runs_loses_no_documents(warehouse, sources):
    polled_docs = [user(key) for key in ("u1", "u2", "u3")]
    run_inputs = [
        sources(user_docs=docs) for docs in (polled_docs[:1], polled_docs, polled_docs)
    ]
    assert [
        stage_by_cursor(warehouse, inputs, tables.STG_USERS) for inputs in run_inputs
    ] == [1, 2, 0]
    assert rows(warehouse.read(tables.STG_USERS), "object_id") == [
        ("u1",),
        ("u2",),
        ("u3",),
    ]


def test_undeclared_fields_from_any_file_are_staged(spark, warehouse, tmp_path):
    (tmp_path / "restaurant_docs.parquet").mkdir()
    documents = [
        user("r1"),
        user("r2", **{"e.mail": "x", "menu": [{"_id": "p", "vegan": True}]}),
    ]
    for index, document in enumerate(documents):
        path = tmp_path / "restaurant_docs.parquet" / f"{index}.parquet"
        pq.write_table(pa.Table.from_pylist([document]), path)
    refresh(warehouse, Sources.in_folder(spark, str(tmp_path)), [tables.DM_RESTAURANTS])
    staged = json.loads(
        rows(warehouse.read(tables.STG_RESTAURANTS), "object_value")[1][0]
    )
    assert (staged["e.mail"], staged["login"]) == ("x", "r2")
    declared_fields = dict.fromkeys(["name", "price", "category"])
    assert staged["menu"] == [{"_id": "p", "vegan": True, **declared_fields}]


def test_json_documents_preserve_source_fields(spark, warehouse, sources):
    timestamp = "2023-01-10 12:00:00"
    documents = [
        {
            "_id": "o1",
            "update_ts": f"{timestamp}.5",
            "remark": f"{timestamp}.5",
            "z": {"b": [1], "a": None},
        },
        {"_id": "o2", "update_ts": timestamp, "order_items": 7},
    ]
    records = [
        (seq, parse_timestamp(timestamp), json.dumps(document))
        for seq, document in enumerate(documents)
    ]
    log_df = create_df(
        spark, "read_seq bigint, read_at timestamp_ntz, body string", records
    )
    inputs = sources().replacing(
        order_docs=parse_json_documents(log_df, "body", ORDER_SCHEMA)
    )
    refresh(warehouse, inputs, [tables.PARSED_ORDERS])

    ((payload, update_ts),) = rows(
        warehouse.read(tables.STG_ORDERS), "object_value", "update_ts"
    )
    assert (json.loads(payload), update_ts) == (
        documents[0] | {"update_ts": timestamp},
        parse_timestamp(f"{timestamp}.5"),
    )
    quarantined = rows(warehouse.quarantine(tables.STG_ORDERS), "object_id", "problems")
    assert quarantined == [("o2", "field of the wrong type")]


def test_new_window_does_not_reprocess_old_records(warehouse, sources):
    records = [
        delivery(f"d{day}", order_ts=f"2023-01-{day} 12:00:00") for day in (10, 20)
    ]
    windows = [ApiWindow.looking_back(date(2023, 1, run_day)) for run_day in (16, 23)]
    inputs = sources(delivery_records=records)
    assert [stage_deliveries(warehouse, inputs, window) for window in windows] == [2, 0]

    updated = delivery("d10", order_ts="2023-01-10 12:00:00", rate=1)
    assert (
        stage_deliveries(
            warehouse, sources(delivery_records=[*records, updated]), windows[0]
        )
        == 1
    )
    staged = rows(warehouse.read(tables.STG_DELIVERIES), "object_id", "read_seq")
    assert staged == [("d10", updated["read_seq"]), ("d20", records[1]["read_seq"])]


def test_retry_after_failure_before_cursor_commit_is_idempotent(
    warehouse, sources, monkeypatch
):
    inputs = sources(user_docs=[user("a"), user("b")])
    for failing_spec in (tables.STG_USERS, tables.DM_USERS):
        fail_before_cursor_commit(monkeypatch, failing_spec)
        with pytest.raises(InterruptedError):
            refresh(warehouse, inputs, [tables.DM_USERS])
    written = rows(warehouse.read(tables.DM_USERS))

    refresh(warehouse, inputs, [tables.DM_USERS])
    assert len(written) == 2 and rows(warehouse.read(tables.DM_USERS)) == written
    for spec in (tables.STG_USERS, tables.DM_USERS):
        assert warehouse.table(spec).snapshot().seq == 1


def test_strict_mode_rejects_entire_load(spark, tmp_path, sources):
    strict_warehouse = Warehouse(spark, tmp_path, strict=True)
    users = [user("a"), user("b", login=None)]
    with pytest.raises(ConstraintViolation, match=r"missing user_login \(1 rows\)"):
        refresh(strict_warehouse, sources(user_docs=users), [tables.DM_USERS])
    assert (
        rows(strict_warehouse.read(tables.DM_USERS)) == []
        and strict_warehouse.cursors.get("dm_users") == {}
    )

    refresh(
        strict_warehouse,
        sources(user_docs=[*users, user("b", "2023-02-01")]),
        [tables.DM_USERS],
    )
    assert rows(strict_warehouse.read(tables.DM_USERS), "user_id") == [("a",), ("b",)]


def test_weekly_windows_are_contiguous(spark, extracts, warehouse):
    order_times = ["01 23:59:59", "02 00:00:00", "08 23:59:59.9", "09 00:00:00"]
    records = [
        delivery(f"d{n}", order_ts=f"2023-01-{time}")
        for n, time in enumerate(order_times)
    ]
    load = partial(
        load_delivery_system, spark, extracts(delivery_records=records), warehouse.path
    )

    report_df = load(first_run=date(2023, 1, 3), last_run=date(2023, 1, 15))
    assert rows(warehouse.read(tables.STG_DELIVERIES), "object_id") == [
        ("d1",),
        ("d2",),
    ]
    assert rows(report_df)[1] == ("stg_deliveries", 2, 0, 0, 0, 2)

    report_df = load(first_run=date(2023, 1, 16), last_run=date(2023, 1, 16))
    assert rows(report_df)[1] == ("stg_deliveries", 3, 0, 0, 0, 3)


def test_invalid_records_are_quarantined_once_without_fallback_to_older_version(
    warehouse, sources
):
    older = delivery("d1")
    invalid_ts = delivery("d1", order_ts="soon")
    # Synthetic test data: a truncated payload.
    truncated = {**delivery("d2"), "payload": '{"delivery_id": "d2", "ra'}
    invalid_records = [invalid_ts, truncated, truncated, delivery(None)]
    for day, records in enumerate((invalid_records, [older], invalid_records), start=1):
        log = [record | {"read_at": datetime(2023, 2, day)} for record in records]
        read_counts = refresh(
            warehouse, sources(delivery_records=log), [tables.STG_DELIVERIES]
        )
        assert read_counts == {tables.STG_DELIVERIES: len(records)}

    assert rows(warehouse.read(tables.STG_DELIVERIES)) == []
    quarantine_df = warehouse.quarantine(tables.STG_DELIVERIES)
    assert rows(quarantine_df, "problems", "object_id") == [
        ("malformed payload", None),
        ("missing delivery_id", None),
        ("missing order_ts", "d1"),
    ]
    assert (truncated["payload"],) in rows(quarantine_df, "object_value")
    assert warehouse.table(tables.STG_DELIVERIES).snapshot().seq == 1


def test_courier_removed_from_source_is_retained(warehouse, sources):
    for couriers in ([courier("c1"), courier("c2")], [courier("c2", name="Renamed")]):
        refresh(warehouse, sources(courier_records=couriers), [tables.DM_COURIERS])
    names = rows(warehouse.read(tables.DM_COURIERS), "courier_name")
    assert names == [("Courier c1",), ("Renamed",)]


def test_staged_json_contains_full_source_record_with_sorted_keys(
    spark, warehouse, dirty_dir
):
    def parse_sorted_json(text: str):
        def check_key_order(pairs):
            assert [key for key, _ in pairs] == sorted(dict(pairs))
            return dict(pairs)

        return json.loads(text, parse_float=Decimal, object_pairs_hook=check_key_order)

    def to_json_value(value):
        if isinstance(value, dict):
            return {
                k: to_json_value(v)
                for k, v in value.items()
                if k not in ("read_seq", "read_at")
            }
        if isinstance(value, list):
            return [to_json_value(element) for element in value]
        return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value

    source_by_spec = {
        tables.STG_ORDERS: "order_docs",
        tables.STG_RESTAURANTS: "restaurant_docs",
        tables.STG_USERS: "user_docs",
        tables.STG_COURIERS: "courier_records",
        tables.STG_DELIVERIES: "delivery_records",
    }
    refresh(warehouse, Sources.in_folder(spark, dirty_dir), source_by_spec)
    for spec, source in source_by_spec.items():
        records_by_seq = {
            record["read_seq"]: record for record in read_source(dirty_dir, source)
        }
        for staged_json, read_seq in rows(
            warehouse.read(spec), "object_value", "read_seq"
        ):
            record = records_by_seq[read_seq]
            expected = to_json_value(record)
            if "payload" in record:
                expected = json.loads(record["payload"], parse_float=Decimal)
            assert (
                parse_sorted_json(staged_json) == expected
                and "\\u04" not in staged_json
            )
