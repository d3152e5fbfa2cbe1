"""Tests for warehouse maintenance: pay terms, mart repairs, backfills and staging imports."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_timestamp,
    courier,
    delivery,
    make_item,
    order,
    restaurant,
    rows,
    make_transaction,
    user,
    write_sources,
)
from tiffinhouse import cli
from tiffinhouse.catalog import JOBS
from tiffinhouse.model import tables
from tiffinhouse.model.tariff import STANDARD_TARIFF
from tiffinhouse.operators.constraints import ConstraintViolation
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.queries.operations import import_staging, repair_mart, set_pay_terms
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.streaming.files import replay_in_batches
from tiffinhouse.streaming.loads import keep_courier_ledger

JANUARY = "2023-01-10 12:00:00"
FEBRUARY = "2023-02-10 12:00:00"
HALF_TIP_SHARE_TERMS = replace(STANDARD_TARIFF, tip_share=Decimal("0.5"))


def make_february_deliveries(numbers: range) -> list[dict]:
    return [
        delivery(f"f{number}", order_id="o2", order_ts=FEBRUARY) for number in numbers
    ]


def make_orders(quantity: int, updated: str | None = None) -> list[dict]:
    order_times = {"o1": JANUARY, "o2": FEBRUARY}.items()
    items = [make_item("p1", quantity, 100)]
    return [order(key, ts, items=items, updated=updated) for key, ts in order_times]


@pytest.fixture
def loaded(spark, extracts, warehouse):
    """Return a warehouse with two months of orders and terms that pay couriers 205 per delivery."""
    source_dir = extracts(
        restaurant_docs=[restaurant("r1")],
        user_docs=[user("u1")],
        order_docs=make_orders(1),
        bonus_outbox=[make_transaction(key, p1=(0, 0)) for key in ("o1", "o2")],
        courier_records=[courier("c1")],
        delivery_records=[delivery(f"j{number}") for number in range(20)],
    )
    refresh(
        warehouse,
        Sources.in_folder(spark, source_dir),
        tables.MART_TABLES,
        tariff=HALF_TIP_SHARE_TERMS,
    )
    return warehouse


def pay(warehouse) -> list[Decimal]:
    ledger_df = warehouse.read(tables.COURIER_LEDGER)
    return [
        amount
        for _, amount in rows(ledger_df, "settlement_month", "courier_reward_sum")
    ]


def collect_restaurant_rewards(warehouse) -> list[Decimal]:
    settlement_df = warehouse.read(tables.SETTLEMENT_REPORT)
    return [
        amount
        for _, amount in rows(settlement_df, "settlement_date", "restaurant_reward_sum")
    ]


def test_stored_pay_terms_apply_to_small_large_and_streaming_batches(
    spark, extracts, loaded
):
    def make_delivery_sources(numbers: range) -> Sources:
        return Sources.in_folder(
            spark, extracts(delivery_records=make_february_deliveries(numbers))
        )

    refresh(loaded, make_delivery_sources(range(1)), tables.MART_TABLES)
    assert pay(loaded) == [20 * 205, 205]
    refresh(loaded, make_delivery_sources(range(1, 100)), tables.MART_TABLES)
    assert pay(loaded) == [20 * 205, 100 * 205]
    replay_in_batches(
        loaded,
        make_delivery_sources(range(100, 101)),
        keep_courier_ledger,
        "delivery_records",
    )
    assert pay(loaded) == [20 * 205, 101 * 205]

    cli.main(
        ["set_pay_terms", loaded.path, "--fee-share", "0.1", "--tiers", "3:0:1,:0.3:0"]
    )
    assert (pay(loaded), collect_restaurant_rewards(loaded)) == (
        [20 * 305, 101 * 305],
        [90, 90],
    )
    with pytest.raises(ValueError, match="tiers must ascend"):
        set_pay_terms(spark, loaded.path, tiers="4:0.1:100")


def test_mart_jobs_preserve_months_missing_from_extracts(spark, extracts, loaded):
    february_dir = extracts(delivery_records=make_february_deliveries(range(2)))
    assert JOBS["settlement_report"](spark, february_dir, loaded.path).count() == 2
    assert JOBS["courier_ledger"](spark, february_dir, loaded.path).count() == 2
    assert (collect_restaurant_rewards(loaded), pay(loaded)) == (
        [75, 75],
        [20 * 205, 2 * 205],
    )


def test_repair_mart_restores_only_the_requested_mart(spark, loaded):
    for mart in tables.MART_TABLES:
        loaded.table(mart).replace(loaded.read(mart).limit(0))
    for _ in range(2):
        cli.main(["repair_mart", loaded.path, "courier_ledger"])
        assert (pay(loaded), collect_restaurant_rewards(loaded)) == ([20 * 205], [])
        assert loaded.table(tables.COURIER_LEDGER).snapshot().seq == 3
    with pytest.raises(ValueError, match="none of the marts"):
        repair_mart(spark, loaded.path, "dm_users")


def test_backfill_rebuilds_requested_month_and_clears_backlog(spark, extracts, loaded):
    def get_backlog() -> dict[str, int]:
        pending_df = JOBS["source_backlog"](spark, corrections_dir, loaded.path).where(
            "pending_rows > 0"
        )
        return dict(rows(pending_df, "source_table", "pending_rows"))

    late_user = user("late", "2022-05-01")
    corrections_dir = extracts(
        order_docs=make_orders(2, "2023-03-01"), user_docs=[late_user]
    )
    assert get_backlog() == {"order_docs": 2, "user_docs": 1}
    JOBS["backfill_settlement_month"](
        spark, corrections_dir, loaded.path, month=date(2023, 1, 20)
    )
    assert collect_restaurant_rewards(loaded) == [150, 75] and get_backlog() == {}


def test_import_staging_preserves_ids_and_cursors_and_rejects_duplicates(
    spark, extracts, warehouse, tmp_path
):
    def write_export(*ids: int) -> str:
        common_fields = {
            "object_value": '{"name": "Kim", "login": "kim"}',
            "update_ts": parse_timestamp(JANUARY),
        }
        users = [
            {"id": user_id, "object_id": key, **common_fields}
            for user_id, key in zip(ids, "ab")
        ]
        pq.write_table(pa.Table.from_pylist(users), tmp_path / "stg_users.parquet")
        settings = f'{{"last_loaded_ts": "{JANUARY}"}}'
        cursor = {"id": 1, "workflow_key": "stg_users", "workflow_settings": settings}
        return write_sources(tmp_path, load_cursors=[cursor])

    with pytest.raises(ConstraintViolation, match="repeated id in stg_users"):
        import_staging(spark, warehouse.path, write_export(70, 70))
    for _ in range(2):
        assert rows(import_staging(spark, warehouse.path, write_export(70, 5))) == [
            ("stg_users", 2, 70)
        ]

    users = [user("a", JANUARY), user("b", FEBRUARY), user("c", FEBRUARY)]
    sources = Sources.in_folder(spark, extracts(user_docs=users))
    read_counts = refresh(warehouse, sources, [tables.DM_USERS])
    assert read_counts == {tables.STG_USERS: 2}
    logins = rows(warehouse.read(tables.DM_USERS), "id", "user_login")
    assert logins == [(5, "b"), (70, "kim"), (71, "c")]
