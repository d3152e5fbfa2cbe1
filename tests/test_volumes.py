"""Tests that large loads keep shuffle volume low and do not shuffle wide rows unnecessarily."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    courier,
    delivery,
    make_item,
    metered,
    order,
    restaurant,
    rows,
    make_transaction,
    user,
)
from tests.test_plans import explain_final_plan
from tiffinhouse.functions.json_fields import parse_json_fields
from tiffinhouse.model import dimensions, facts, staging, tables
from tiffinhouse.model.payments import build_payment_rows
from tiffinhouse.operators.constraints import ConstraintViolation
from tiffinhouse.operators.membership import high_match_semi_join
from tiffinhouse.operators.versions import latest_of_wide
from tiffinhouse.plans import order_model
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.reports.orders import order_details
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.cursor_scans import next_by_time
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import ForeignKey, TableSpec
from tiffinhouse.streaming.files import catch_up, read_stream
from tiffinhouse.streaming.loads import keep_courier_ledger

COLUMNS = {"id": "bigint", "k": "bigint", "version": "int", "body": "string"}
WIDE_SPEC = TableSpec("test", "wide", COLUMNS, key=("k",), generates_id=True)

# A payload that is unique per `id` and that shuffle compression cannot shrink.
BODY_BYTES = 1024
BODY_SQL = (
    "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)), '')"
)


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def load_sales(spark, warehouse, extracts):
    """Return a function that loads paid orders with the given keys, plus any extra source rows."""

    def load(keys: str, price: int = 10, user_id: str = "u1", **extra_sources):
        orders = [
            order(key, items=[make_item("p1", 1, price)], by=user_id) for key in keys
        ]
        payments = [make_transaction(key, p1=(0, 1)) for key in keys]
        source_dir = extracts(order_docs=orders, bonus_outbox=payments, **extra_sources)
        refresh(
            warehouse, Sources.in_folder(spark, source_dir), [tables.FCT_PRODUCT_SALES]
        )

    return load


def spy_on_order_keys(monkeypatch, module, func_name: str) -> list[str]:
    """Patch `func_name` in `module` and return a list that collects the order keys passed to it."""
    original, keys = getattr(module, func_name), []

    def spy(orders, *args):
        keys.extend(key for (key,) in rows(orders, "order_key"))
        return original(orders, *args)

    monkeypatch.setattr(module, func_name, spy)
    return keys


def create_wide_df(spark, start: int, end: int, version: int) -> DataFrame:
    """Create wide rows for the keys in [start, end).

    Key 990 is null, and the key type (int) is narrower than in the table schema (bigint).
    """
    columns = (
        "nullif(int(id), 990) as k",
        f"{version} as version",
        f"{BODY_SQL} as body",
    )
    return spark.range(start, end).selectExpr(*columns)


def test_bulk_upsert_shuffles_only_rows_with_matching_keys(
    spark, warehouse, tmp_path, as_if_large
):
    warehouse.table(WIDE_SPEC).upsert(create_wide_df(spark, 0, 1000, version=1))
    initial_ids = set(rows(warehouse.read(WIDE_SPEC), "k", "id"))
    with metered(spark, tmp_path) as metrics:
        warehouse.table(WIDE_SPEC).upsert(create_wide_df(spark, 970, 2000, version=2))
    assert metrics["shuffled bytes"] < 200 * BODY_BYTES

    stored_df = warehouse.read(WIDE_SPEC)
    assert rows(stored_df.groupBy("version").count()) == [(1, 970), (2, 1030)]
    assert (
        initial_ids < set(rows(stored_df, "k", "id"))
        and len(set(rows(stored_df, "id"))) == 2000
    )


def test_bulk_load_recomputes_only_changed_sales(warehouse, load_sales, monkeypatch):
    load_sales("abc", restaurant_docs=[restaurant("r1")], user_docs=[user("u1")])
    recomputed_keys = spy_on_order_keys(monkeypatch, order_model, "sales_facts")
    load_sales("cde", price=20)
    assert recomputed_keys == list("cde")
    sales = rows(warehouse.read(tables.FCT_PRODUCT_SALES), "order_key", "total_sum")
    assert sales == [("a", 10), ("b", 10), ("c", 20), ("d", 20), ("e", 20)]


def test_mostly_new_batch_replaces_only_rows_in_scope(
    spark, warehouse, tmp_path, as_if_large
):
    table = warehouse.table(WIDE_SPEC)
    table.upsert(create_wide_df(spark, 0, 1000, version=1))
    with metered(spark, tmp_path) as metrics:
        batch_df = create_wide_df(spark, 980, 2000, version=2)
        table.replace(
            batch_df, lambda df: df.where("k >= 970 or k is null"), mostly_new=True
        )
    assert metrics["shuffled bytes"] < 200 * BODY_BYTES
    assert rows(warehouse.read(WIDE_SPEC).groupBy("version").count()) == [
        (1, 970),
        (2, 1020),
    ]


def test_bulk_load_resolves_foreign_keys_only_for_affected_orders(
    warehouse, load_sales, monkeypatch
):
    load_sales(
        "ab", restaurant_docs=[restaurant("r1")], user_docs=[user("u1"), user("leaves")]
    )
    load_sales("c", user_id="late")
    load_sales("d", user_id="leaves")
    recomputed_keys = spy_on_order_keys(monkeypatch, dimensions, "order_dimension")
    load_sales("ef", user_docs=[user("late"), user("leaves", login=None)])
    assert recomputed_keys == list("cdef")
    assert rows(warehouse.read(tables.DM_ORDERS), "order_key") == [
        (key,) for key in "abcef"
    ]


def test_read_shuffles_only_potentially_superseded_rows(
    spark, warehouse, tmp_path, as_if_large
):
    warehouse.table(WIDE_SPEC).upsert(create_wide_df(spark, 0, 1000, version=1))
    warehouse.table(WIDE_SPEC).upsert(create_wide_df(spark, 950, 1000, version=2))
    with metered(spark, tmp_path) as metrics:
        stored = rows(warehouse.read(WIDE_SPEC), "version", "body")
    assert metrics["shuffled bytes"] < 200 * BODY_BYTES
    assert [version for version, _ in stored] == [1] * 950 + [2] * 50


def test_sales_join_and_aggregation_by_order_share_one_shuffle(warehouse, load_sales):
    load_sales("ab", restaurant_docs=[restaurant("r1")], user_docs=[user("u1")])
    input_specs = (
        tables.PARSED_ORDERS,
        tables.DM_ORDERS,
        tables.DM_PRODUCTS,
        tables.PARSED_PAYMENTS,
    )
    totals_df = (
        facts.sales_facts(*map(warehouse.read, input_specs))
        .groupBy("order_key")
        .sum("total_sum")
    )
    # Expect four exchanges: items and products, each partitioned by product, then items with
    # payments and the order keys, each partitioned by order.
    assert explain_final_plan(totals_df).count("Exchange hashpartitioning") == 4
    assert rows(totals_df) == [("a", 10), ("b", 10)]


def test_table_and_scratch_files_are_compressed(spark, warehouse, tmp_path):
    batch_df = materialize(
        create_wide_df(spark, 0, 2000, version=1), str(tmp_path / "scratch")
    )
    warehouse.table(WIDE_SPEC).upsert(batch_df)
    for folder in ("scratch", "warehouse"):
        size_bytes = sum(
            file.stat().st_size for file in (tmp_path / folder).rglob("*.parquet")
        )
        assert 0 < size_bytes < 0.7 * 2000 * BODY_BYTES


def test_staging_shuffles_only_documents_with_multiple_versions(
    spark, tmp_path, as_if_large
):
    log_df = spark.range(1030).selectExpr(
        "id as read_seq",
        "string(id % 1000) as _id",
        "timestamp_ntz'2023-01-01' as update_ts",
        f"{BODY_SQL} as remark",
    )
    log_df = materialize(log_df, str(tmp_path / "log"))
    with metered(spark, tmp_path) as metrics:
        staged = rows(staging.document_rows(log_df), "read_seq", "object_value")
    assert metrics["shuffled bytes"] < 200 * BODY_BYTES
    assert [read_seq for read_seq, _ in staged] == list(range(30, 1030))


def test_json_field_extraction_does_not_copy_parsed_document(spark):
    json_df = spark.range(2).selectExpr("to_json(struct(id as k)) as text")
    fields_df = parse_json_fields(json_df, "text", {"k": "int"}).select("k")
    assert "$[0]," not in explain_final_plan(fields_df)
    assert rows(fields_df) == [(0,), (1,)]


def test_order_details_are_not_reshuffled_for_name_lookups(
    spark, extracts, monkeypatch
):
    monkeypatch.setattr("tiffinhouse.reports.orders.materialize", lambda df, _: df)
    source_dir = extracts(
        restaurant_docs=[restaurant("r1")],
        user_docs=[user("u1")],
        order_docs=[order("o1", items=[make_item("p1", 2, 10)])],
        bonus_outbox=[make_transaction("o1", p1=(0, 1))],
        courier_records=[courier("c1"), courier("c2")],
        delivery_records=[delivery("d2"), delivery("d1", courier_id="c2")],
    )
    details_df = order_details(spark, source_dir)
    assert not re.search(
        r"Exchange \S*(restaurant|user)_id#", explain_final_plan(details_df)
    )
    actual = rows(
        details_df, "restaurant_name", "user_login", "courier_name", "total_sum"
    )
    assert actual == [("Restaurant r1", "u1", "Courier c1", 20)]


def test_stream_shuffles_only_deliveries_with_duplicate_keys(
    spark, warehouse, tmp_path, as_if_large
):
    # Synthetic test data: record 500 is truncated, and the last 30 records update the first 30.
    payload_sql = (
        f"to_json(struct(string(id % 2000) as delivery_id, {BODY_SQL} as remark))"
    )
    records_df = spark.range(2030).selectExpr(
        "id as read_seq",
        "timestamp_ntz'2023-01-01' as read_at",
        f"if(id = 500, left({payload_sql}, 9), {payload_sql}) as payload",
    )
    records_df.write.parquet(str(tmp_path / "landed"))
    stream = read_stream(spark, "delivery_records", str(tmp_path / "landed"))
    with metered(spark, tmp_path) as metrics:
        catch_up(keep_courier_ledger(warehouse, stream))
    assert metrics["shuffled bytes"] < 1000 * BODY_BYTES

    staged = rows(
        warehouse.table(tables.STG_DELIVERIES).snapshot().rows(),
        "read_seq",
        "object_id",
    )
    assert staged == [(n, None if n == 500 else str(n % 2000)) for n in range(30, 2030)]


def test_foreign_key_audit_does_not_shuffle_all_parent_rows(spark, warehouse, tmp_path):
    parent_spec = TableSpec("test", "parents", {"id": "bigint"}, key=("id",))
    foreign_keys = (ForeignKey("parent_id", "parent_id", parent_spec, "id"),)
    columns = {"id": "bigint", "parent_id": "bigint"}
    child_spec = TableSpec(
        "test", "children", columns, key=("id",), links=foreign_keys, audited=True
    )
    warehouse.table(parent_spec).upsert(spark.range(-64, 6400).where("id != 127"))
    with metered(spark, tmp_path) as metrics:
        warehouse.table(child_spec).upsert(
            spark.range(1000).selectExpr("id", "id * 6 - 1 parent_id")
        )
    assert metrics["shuffled"] < 2000

    for missing_id in ("127", "-65", "6400", "null"):
        batch_df = spark.range(1000, 1002).selectExpr(
            "id", f"{missing_id} as parent_id"
        )
        with pytest.raises(ConstraintViolation, match=r"dangling parent_id \(2 rows\)"):
            warehouse.table(child_spec).upsert(batch_df)
    assert warehouse.read(child_spec).count() == 1000


def test_bulk_load_shuffles_full_delivery_rows_once(
    spark, warehouse, extracts, tmp_path
):
    addresses = [
        body for (body,) in rows(create_wide_df(spark, 0, 200, version=1), "body")
    ]
    records = [
        delivery(f"d{n}", address=address) for n, address in enumerate(addresses)
    ]
    source_dir = extracts(
        restaurant_docs=[restaurant("r1")],
        user_docs=[user("u1")],
        order_docs=[order("o1")],
        courier_records=[courier("c1")],
        delivery_records=[*records, delivery("lost", order_id=None, courier_id="c2")],
    )
    sources = Sources.in_folder(spark, source_dir)
    refresh(
        warehouse,
        sources,
        [tables.DM_ORDERS, tables.DM_COURIERS, tables.STG_DELIVERIES],
    )
    with metered(spark, tmp_path) as metrics:
        refresh(warehouse, sources, [tables.DM_DELIVERIES])
    assert metrics["shuffled bytes"] < 2 * 200 * BODY_BYTES

    assert rows(warehouse.read(tables.DM_DELIVERIES), "address") == [
        (x,) for x in addresses
    ]
    quarantined = rows(
        warehouse.quarantine(tables.DM_DELIVERIES), "delivery_id", "problems"
    )
    assert quarantined == [("lost", "not in dm_orders; not in dm_couriers")]


def test_bulk_load_shuffles_each_item_and_payment_once(
    spark, warehouse, extracts, tmp_path
):
    items = [make_item(f"p{n}", 1, 10) for n in range(50)]
    payments = {f"p{n}": (0, 1) for n in range(1, 51)}
    orders = [order(f"o{n}", items=items) for n in range(40)]
    orders.append(
        order("cancelled", status="CANCELLED", items=[make_item("p50", 1, 10)])
    )
    orders.append(order("unlinked", by="nobody", items=items))
    source_dir = extracts(
        restaurant_docs=[restaurant("r1")],
        user_docs=[user("u1")],
        order_docs=orders,
        bonus_outbox=[
            make_transaction(order_doc["_id"], **payments) for order_doc in orders
        ],
    )
    sources = Sources.in_folder(spark, source_dir)
    refresh(
        warehouse,
        sources,
        [tables.DM_ORDERS, tables.DM_PRODUCTS, tables.PARSED_PAYMENTS],
    )
    with metered(spark, tmp_path) as metrics:
        refresh(warehouse, sources, [tables.FCT_PRODUCT_SALES])
    assert metrics["shuffled"] < 2.5 * 40 * 50

    sales = rows(warehouse.read(tables.FCT_PRODUCT_SALES), "order_key", "product_key")
    assert sales == sorted(
        (f"o{n}", f"p{product}") for n in range(40) for product in range(1, 50)
    )


def test_semi_join_is_exact_with_saturated_filters(spark, monkeypatch):
    monkeypatch.setattr("tiffinhouse.operators.membership._WORDS", 8)
    wide_df = create_wide_df(spark, 0, 1000, version=1)
    matched_df = high_match_semi_join(
        wide_df, wide_df.where("k % 3 != 0 or k is null").select("k")
    )
    assert rows(matched_df, "k") == [(k,) for k in range(1000) if k % 3]


def test_only_potential_duplicate_payments_are_shuffled(
    spark, extracts, tmp_path, as_if_large
):
    payments = {f"p{n}": (0, 1) for n in range(20)}
    events = [make_transaction(f"o{n}", **payments) for n in range(100)]
    # Synthetic test data: a duplicate product, a correction, and a correction with a null amount.
    base_event = make_transaction("twice", p1=(0, 2), p2=(0, 3))
    events.append(
        {**base_event, "event_value": base_event["event_value"].replace('"p2"', '"p1"')}
    )
    events += [make_transaction("o1", p1=(0, 5)), make_transaction("o2", p1=(0, None))]
    outbox_df = Sources.in_folder(spark, extracts(bonus_outbox=events))["bonus_outbox"]
    with metered(spark, tmp_path) as metrics:
        actual = rows(
            build_payment_rows(outbox_df), "order_key", "product_key", "bonus_grant"
        )
    assert metrics["shuffled"] < 500

    assert len(actual) == 2002
    expected_deduplicated = [("o1", "p1", 5), ("o2", "p1", None), ("twice", "p1", 3)]
    assert [row for row in actual if row[2] != 1] == expected_deduplicated


def test_selecting_latest_version_does_not_shuffle_updated_documents(
    spark, tmp_path, as_if_large
):
    log_df = spark.range(3000).selectExpr(
        "id as read_seq",
        "string(id % 1000) as _id",
        "if(id < 2000, timestamp_ntz'2023-01-02', timestamp_ntz'2023-01-01') as update_ts",
        f"{BODY_SQL} as remark",
    )
    log_df = materialize(
        log_df.union(log_df.where("read_seq % 100 = 0")), str(tmp_path / "log")
    )
    with metered(spark, tmp_path) as metrics:
        staged = rows(staging.document_rows(log_df), "read_seq", "object_value")
    assert metrics["shuffled bytes"] < 400 * BODY_BYTES
    assert [read_seq for read_seq, _ in staged] == list(range(1000, 2000))


def test_older_versions_are_dropped_despite_filter_false_positives(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("tiffinhouse.operators.membership._WORDS", 16)
    versions_df = create_wide_df(spark, 0, 1000, version=1).union(
        create_wide_df(spark, 400, 1000, version=2)
    )
    latest_df = latest_of_wide(
        materialize(versions_df, str(tmp_path / "log")), ["k"], ["version"]
    )
    assert rows(latest_df.groupBy("version").count()) == [(1, 400), (2, 600)]


def test_batch_count_does_not_shuffle_keys(spark, tmp_path, as_if_large):
    log_df = spark.range(1000).selectExpr(
        "id div 2 as read_seq",
        f"{BODY_SQL} as _id",
        "timestamp_ntz'2023-01-01' as update_ts",
        "timestamp_ntz'2023-01-01' as read_at",
    )
    duplicates_df = log_df.where("read_seq < 10")
    log_df = materialize(
        log_df.union(duplicates_df).union(duplicates_df), str(tmp_path / "log")
    )
    with metered(spark, tmp_path) as metrics:
        assert next_by_time(log_df, {}).size == 1000
    assert metrics["shuffled bytes"] < 200 * BODY_BYTES
