"""Tests that incremental refreshes produce the same warehouse as a single full load."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    courier,
    delivery,
    make_item,
    metered,
    order,
    restaurant,
    rows,
    run_sql,
    fail_before_cursor_commit,
    make_transaction,
    user,
)
from tiffinhouse.catalog import JOBS
from tiffinhouse.crosscheck import load_statement
from tiffinhouse.model import tables
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.quality.health import verify_warehouse
from tiffinhouse.sources.extracts import API_TABLES, DOCUMENT_TABLES, Sources
from tiffinhouse.storage import table
from tiffinhouse.storage.warehouse import Warehouse

WAREHOUSE_REPORTS = (
    "bonus_rank_standing",
    "check_constraints",
    "check_foreign_keys",
    "courier_payslip_lines",
    "courier_tier_moves",
    "ledger_restatement",
    "order_details",
    "platform_margin",
    "restaurant_debt_balance",
    "result_cap",
    "settlement_restatement",
    "settlement_rollup",
    "top_products",
    "unsettled_revenue",
)


@pytest.fixture(scope="module")
def loaded(spark, dirty_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    refresh(warehouse, Sources.in_folder(spark, dirty_dir))
    return warehouse


@pytest.fixture
def grow(spark, extracts, warehouse, as_if_large):
    """Return a function that appends source rows and incrementally refreshes the given tables."""
    accumulated_rows = {}

    def append_and_refresh(*targets, **new_rows_by_source):
        for name, new_rows in new_rows_by_source.items():
            accumulated_rows[name] = accumulated_rows.get(name, []) + new_rows
        refresh(
            warehouse, Sources.in_folder(spark, extracts(**accumulated_rows)), targets
        )

    return append_and_refresh


def test_incremental_refreshes_match_full_load(
    spark, warehouse, loaded, dirty_dir, as_if_large
):
    sources = Sources.in_folder(spark, dirty_dir)
    previous_ids = {}
    for cutoff_ts, cutoff_id in [
        ("2022-03-31", 500),
        ("2022-05-01 00:10", 1100),
        ("2030-01-01", 9999),
    ]:
        before_cutoff = F.expr(f"read_at < timestamp_ntz'{cutoff_ts}'")
        source_filters = dict.fromkeys(DOCUMENT_TABLES + API_TABLES, before_cutoff)
        refresh(
            warehouse,
            sources.where(bonus_outbox=F.col("id") < cutoff_id, **source_filters),
        )
        ids = dict(rows(warehouse.read(tables.STG_ORDERS), "object_id", "id"))
        assert previous_ids.items() <= ids.items()
        previous_ids = ids

    for spec in tables.PUBLISHED_TABLES:
        # Skip fixed columns: a mart row keeps the name it was inserted with, which depends on batching.
        expected = run_sql(dirty_dir, load_statement(spec.name)).drop_columns(
            list(spec.fixed)
        )
        assert_same_rows(warehouse.read(spec).toArrow(), expected)
    totals_df = JOBS["refresh_warehouse"](spark, dirty_dir, warehouse.path)
    assert_same_rows(
        totals_df.toArrow(), run_sql(dirty_dir, load_statement("refresh_warehouse"))
    )
    assert (
        rows(verify_warehouse(spark, dirty_dir, warehouse.path).where("violations > 0"))
        == []
    )
    summaries = [
        JOBS["quarantine_summary"](spark, dirty_dir, w.path)
        for w in (warehouse, loaded)
    ]
    assert rows(summaries[0]) == rows(summaries[1])


def test_second_refresh_writes_nothing(spark, loaded, dirty_dir):
    def get_state():
        loads = [loaded.table(spec).snapshot().loads for spec in tables.ALL_TABLES]
        return loads, rows(loaded.cursors.as_table())

    initial_state = get_state()
    assert set(refresh(loaded, Sources.in_folder(spark, dirty_dir)).values()) == {0}
    assert get_state() == initial_state


@pytest.mark.parametrize("job", WAREHOUSE_REPORTS)
def test_report_on_loaded_warehouse_matches_reference_sql(
    spark, loaded, dirty_dir, job
):
    actual = JOBS[job](spark, dirty_dir, loaded.path).toArrow()
    assert_same_rows(actual, run_sql(dirty_dir, load_statement(job)))


def test_changes_propagate_to_settlement_report(warehouse, grow):
    def read_settlement():
        columns = ("restaurant_name", "settlement_date", "orders_total_sum")
        return rows(warehouse.read(tables.SETTLEMENT_REPORT), *columns)

    jan_1, jan_2, jan_3 = (date(2023, 1, day) for day in (1, 2, 3))
    grow(
        tables.SETTLEMENT_REPORT,
        restaurant_docs=[restaurant("r1", name="Old")],
        user_docs=[user("u1")],
        order_docs=[
            order(
                "o1",
                "2023-01-01",
                items=[make_item("p1", 1, 10), make_item("p2", 1, 5, name=None)],
            ),
            order("o2", "2023-01-02", items=[make_item("p1", 2, 10)]),
            order("o3", "2023-01-03", items=[make_item("p1", 3, 10)], by="late"),
        ],
        bonus_outbox=[
            make_transaction(key, p1=(0, 0), p2=(0, 0)) for key in ("o1", "o2", "o3")
        ],
    )
    assert read_settlement() == [("Old", jan_1, 10), ("Old", jan_2, 20)]

    # A rename, a late-arriving user, and a cancelled order that supplies p2's missing name.
    grow(
        tables.SETTLEMENT_REPORT,
        restaurant_docs=[restaurant("r1", "2023-02-01", name="New")],
        user_docs=[user("late", "2023-02-01")],
        order_docs=[
            order(
                "o2",
                "2023-01-02",
                "CANCELLED",
                [make_item("p2", 1, 5)],
                updated="2023-02-01",
            )
        ],
    )
    assert read_settlement() == [("New", jan_3, 30), ("Old", jan_1, 15)]

    grow(tables.SETTLEMENT_REPORT, user_docs=[user("u1", "2023-03-01", login=None)])
    assert read_settlement() == [("New", jan_3, 30)]


def test_changes_propagate_to_courier_ledger(warehouse, grow):
    def read_ledger():
        columns = ("courier_key", "orders_count", "courier_order_sum")
        return rows(warehouse.read(tables.COURIER_LEDGER), *columns)

    grow(
        tables.COURIER_LEDGER,
        restaurant_docs=[restaurant("r1")],
        user_docs=[user("u1")],
        order_docs=[order("o1")],
        courier_records=[courier("c1")],
        delivery_records=[
            delivery("d1"),
            delivery("d2"),
            delivery("d3", courier_id="late"),
        ],
    )
    assert read_ledger() == [("c1", 2, 400)]

    updated_deliveries = [delivery("d2", rate=1)]
    grow(
        tables.COURIER_LEDGER,
        delivery_records=updated_deliveries,
        courier_records=[courier("late")],
    )
    assert read_ledger() == [("c1", 2, 200), ("late", 1, 200)]

    # The order timestamp shifts by a second, so the deliveries' order_ts is no longer in the model.
    grow(tables.COURIER_LEDGER, order_docs=[order("o1", "2023-01-10 12:00:01")])
    assert read_ledger() == []


def test_retry_of_interrupted_load_handles_reverted_change(
    warehouse, grow, monkeypatch
):
    grow(tables.DM_ORDERS, restaurant_docs=[restaurant("r1")], order_docs=[order("o1")])
    fail_before_cursor_commit(monkeypatch, tables.DM_ORDERS)
    with pytest.raises(InterruptedError):
        grow(tables.DM_ORDERS, user_docs=[user("u1")])
    assert rows(warehouse.read(tables.DM_ORDERS), "order_key") == [("o1",)]

    grow(tables.DM_ORDERS, user_docs=[user("u1", "2023-02-01", login=None)])
    assert rows(warehouse.read(tables.DM_ORDERS)) == []


def test_verify_warehouse_detects_manually_deleted_parent(
    spark, warehouse, grow, empty_dir
):
    parents = {"restaurant_docs": [restaurant("r1")], "user_docs": [user("u1")]}
    grow(tables.DM_ORDERS, order_docs=[order("o1"), order("o2")], **parents)
    warehouse.table(tables.DM_USERS).replace(warehouse.read(tables.DM_USERS).limit(0))
    violations_df = verify_warehouse(spark, empty_dir, warehouse.path).where(
        "violations > 0"
    )
    assert rows(violations_df) == [("dm_orders", "link to dm_users", 2)]


def test_verify_warehouse_detects_duplicate_payment(spark, warehouse, grow, empty_dir):
    grow(tables.PARSED_PAYMENTS, bonus_outbox=[make_transaction("o1", p1=(1, 2))])
    payment_df = warehouse.table(tables.PARSED_PAYMENTS).snapshot().rows()
    payment_df = payment_df.withColumn("order_key", F.lit("o2"))
    warehouse.table(tables.PARSED_PAYMENTS).upsert(payment_df.union(payment_df))
    violations_df = verify_warehouse(spark, empty_dir, warehouse.path).where(
        "violations > 0"
    )
    assert rows(violations_df) == [("parsed_payments", "unique key", 1)]


def test_active_from_is_recomputed_when_earliest_order_drops_product(warehouse, grow):
    def load_and_get_active_from_days(*orders, **parents):
        grow(tables.DM_PRODUCTS, order_docs=list(orders), **parents)
        return [
            ts.day for (ts,) in rows(warehouse.read(tables.DM_PRODUCTS), "active_from")
        ]

    initial_orders = [
        order(f"o{day}", f"2023-01-0{day}", items=[make_item("p1", 1, 10)])
        for day in (1, 2, 3)
    ]
    assert load_and_get_active_from_days(
        *initial_orders, restaurant_docs=[restaurant("r1")]
    ) == [1]
    assert load_and_get_active_from_days(order("o2", "2023-01-04")) == [1]
    assert load_and_get_active_from_days(order("o1", "2023-01-05")) == [3]
    assert load_and_get_active_from_days(order("o3", "2023-01-06")) == []


def test_small_refresh_reads_do_not_scale_with_history_size(
    spark, extracts, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(table, "ROW_GROUP_ROWS", 100)

    def make_source_rows(hours, product=None, updated=None) -> dict[str, list[dict]]:
        order_times = {
            f"{n * 7919 % 99991}": datetime(2022, 2, 1) + timedelta(hours=n)
            for n in hours
        }
        product_by_order = {
            key: product or f"p{ts:%Y%m}" for key, ts in order_times.items()
        }
        return {
            "order_docs": [
                order(
                    key,
                    str(ts),
                    items=[make_item(product_by_order[key], 1, 10)],
                    updated=updated,
                )
                for key, ts in order_times.items()
            ],
            "bonus_outbox": [
                make_transaction(key, **{product_by_order[key]: (0, 1)})
                for key in order_times
            ],
            "delivery_records": [
                delivery(key, order_id=key, order_ts=str(ts))
                for key, ts in order_times.items()
            ],
        }

    def measure_rows_read(hours: int) -> int:
        parents = {"restaurant_docs": [restaurant("r1")], "user_docs": [user("u1")]}
        history_dir = extracts(
            courier_records=[courier("c1")], **parents, **make_source_rows(range(hours))
        )
        warehouse = Warehouse(spark)
        refresh(warehouse, Sources.in_folder(spark, history_dir))
        # Update the oldest order and insert a new one, both referencing a new product.
        increment_dir = extracts(
            **make_source_rows([0, hours], "new", updated="2030-01-01")
        )
        with metered(spark, tmp_path) as metrics:
            totals_df = JOBS["refresh_warehouse"](spark, increment_dir, warehouse.path)
            assert ("fct_product_sales", hours + 1, 10 * (hours + 1)) in rows(totals_df)
        return metrics["read"]

    baseline_reads = measure_rows_read(6000)
    doubled_history_reads = measure_rows_read(12_000)
    assert (
        0 < doubled_history_reads < 1.25 * baseline_reads
        and doubled_history_reads < 12_000
    )
