"""Test settlement and courier pay rules against hand-calculated examples."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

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
from tiffinhouse.model import tables
from tiffinhouse.model.tariff import STANDARD_TARIFF, Tier
from tiffinhouse.model.views import DerivedModel, StoredModel
from tiffinhouse.operators.constraints import ConstraintViolation
from tiffinhouse.plans.marts import write_ledger_strict
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.quality.health import quarantine_summary, reconcile_marts
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.warehouse import Warehouse

# Each courier's deliveries as (rating, order value, tip) tuples.
DELIVERIES_BY_COURIER = {
    "c1": [(3, 1000, 10), (4, 3000, 20)],
    "c2": [(4, 1000, 10), (4, 3000, 20)],
    "c3": [(4, 1000, 10), (5, 3000, 20)],
    "c4": [(5, 1000, 10), ("5", "3000.00", 20)],
    "c5": [(5, 1000, 1)] * 9 + [(4, 1000, 1)],
    "c6": [(5, 1000, 1)] * 7 + [(4, 1000, 1)],
    "c7": [(5, 1000, 0)],
}
EXAMPLE_SOURCES = {
    "restaurant_docs": [restaurant("r1", name="Щи да каша"), restaurant("r2")],
    "user_docs": [user("u1"), user("u2")],
    "order_docs": [
        order(
            "o1",
            "2023-01-10 12:00:00",
            items=[make_item("p1", 2, 100), make_item("p2", 1, 50)],
        ),
        order("o2", "2023-01-10 18:30:00", items=[make_item("p1", 1, 120)], by="u2"),
        order("o3", "2023-01-10 12:00:00", "CANCELLED", [make_item("p3", 1, 70)]),
        order(
            "o4",
            "2023-01-11 09:00:00",
            items=[make_item("p4", 3, 200)],
            place="r2",
            by="u2",
        ),
        order("o5", "2023-01-31 23:59:59", items=[make_item("p4", 1, 200)], place="r2"),
        order(
            "o6", "2023-02-01 00:00:00", "OPEN", [make_item("p4", 1, 200)], place="r2"
        ),
        order("o7", "2023-02-01 10:00:00", items=[make_item("p2", 1, 50)], by="u9"),
    ],
    "bonus_outbox": [
        make_transaction("o1", p1=(20, 9), p2=(0, 2.5)),
        make_transaction("o2", p1=(100, 1)),
        make_transaction("o3", p3=(0, 0)),
        make_transaction("o5", p4=(200, 0)),
        make_transaction("o6", p4=(0, 10)),
        make_transaction("o7", p2=(0, 2.5)),
    ],
    "courier_records": [courier(key) for key in DELIVERIES_BY_COURIER],
    "delivery_records": [
        delivery(
            f"{key}-{n}",
            courier_id=key,
            order_ts="2023-01-10 12:00:00.999",
            **dict(zip(("rate", "sum", "tip_sum"), values)),
        )
        for key, deliveries in DELIVERIES_BY_COURIER.items()
        for n, values in enumerate(deliveries)
    ],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Sources:
    return Sources.in_folder(
        spark, write_sources(tmp_path_factory.mktemp("example"), **EXAMPLE_SOURCES)
    )


@pytest.fixture(scope="module")
def loaded(spark, example) -> Warehouse:
    warehouse = Warehouse(spark)
    refresh(warehouse, example)
    return warehouse


@pytest.fixture(scope="module", params=["derived", "stored"])
def model(request, example, loaded):
    return DerivedModel(example) if request.param == "derived" else StoredModel(loaded)


def test_product_dimension_keeps_latest_version(model):
    assert rows(model.products, "product_id", "product_price", "active_from") == [
        ("p1", 120, parse_timestamp("2023-01-10 18:30:00")),
        ("p2", 50, parse_timestamp("2023-01-10 12:00:00")),
        ("p3", 70, parse_timestamp("2023-01-10 12:00:00")),
        ("p4", 200, parse_timestamp("2023-01-11 09:00:00")),
    ]


def test_sales_exclude_cancelled_orders_and_orders_missing_transaction_or_user(model):
    assert rows(model.sales, "order_key", "product_key", "total_sum") == [
        *(("o1", "p1", 200), ("o1", "p2", 50), ("o2", "p1", 120)),
        *(("o5", "p4", 200), ("o6", "p4", 200)),
    ]


def test_settlement_counts_closed_orders_and_allows_negative_payout(model):
    assert rows(model.settlement) == [
        ("r1", "Щи да каша", date(2023, 1, 10), 2, 370, 120, 12.5, 92.5, 157.5),
        ("r2", "Restaurant r2", date(2023, 1, 31), 1, 200, 200, 0, 50, -50),
    ]


def test_tier_uses_unrounded_mean_rating_and_minimum_pay_applies_per_delivery(model):
    columns = (
        "rate_avg",
        "order_processing_fee",
        "courier_order_sum",
        "courier_reward_sum",
    )
    assert rows(model.ledger, "courier_key", *columns) == [
        ("c1", 3.5, 1000, 250, Decimal("278.50")),
        ("c2", 4, 1000, 360, Decimal("388.50")),
        ("c3", 4.5, 1000, 415, Decimal("443.50")),
        ("c4", 5, 1000, 500, Decimal("528.50")),
        ("c5", Decimal("4.9"), 2500, 2000, Decimal("2009.50")),
        ("c6", Decimal("4.9"), 2000, 1400, Decimal("1407.60")),
    ]


def test_deliveries_use_lowest_timestamp_id_when_orders_share_a_second(loaded):
    timestamp_ids = rows(
        loaded.read(tables.DM_TIMESTAMPS).where("time = '12:00:00'"), "id"
    )
    facts = rows(loaded.read(tables.FCT_DELIVERIES), "timestamp_id")
    assert len(timestamp_ids) == 2 and facts == [min(timestamp_ids)] * len(
        EXAMPLE_SOURCES["delivery_records"]
    )


def test_published_tables_join_on_surrogate_keys_in_sql(spark, loaded):
    loaded.create_views(tables.PUBLISHED_TABLES)
    user_spend_df = spark.sql("""
        select u.user_login, sum(f.total_sum)
        from fct_product_sales f
        join dm_orders o on o.id = f.order_id
        join dm_users u on u.id = o.user_id
        group by 1
    """)
    assert rows(user_spend_df) == [("u1", 650), ("u2", 120)]


def test_quarantine_summary_counts_rows_by_table_and_reason(spark, loaded, empty_dir):
    assert rows(quarantine_summary(spark, empty_dir, loaded.path)) == [
        ("courier_ledger", "courier_tips_sum", 1),
        ("dm_orders", "not in dm_users", 1),
    ]


def test_reconciliation_detects_stale_mart(spark, loaded, extracts):
    updated_sources = EXAMPLE_SOURCES | {
        "bonus_outbox": [
            *EXAMPLE_SOURCES["bonus_outbox"],
            make_transaction("o4", p4=(0, 0)),
        ]
    }
    report_df = reconcile_marts(spark, extracts(**updated_sources), loaded.path)
    reward_diff_df = report_df.selectExpr(
        "mart", "differing_rows", "recomputed_reward - stored_reward"
    )
    assert rows(reward_diff_df) == [
        ("courier_ledger", 0, 0),
        ("settlement_report", 1, 450),
    ]


def test_strict_ledger_load_is_atomic(example, warehouse):
    courier_months_df = DerivedModel(example).courier_months
    with pytest.raises(ConstraintViolation) as exc_info:
        write_ledger_strict(warehouse, courier_months_df)
    assert exc_info.value.broken == {"courier_tips_sum": 1}
    assert rows(warehouse.read(tables.COURIER_LEDGER)) == []

    write_ledger_strict(warehouse, courier_months_df.where("courier_key != 'c7'"))
    assert warehouse.read(tables.COURIER_LEDGER).count() == 6


def test_custom_tariff_changes_payouts(example):
    flat_tier = Tier(below=None, share=Decimal("0.5"), floor=Decimal(600))
    model = DerivedModel(
        example, replace(STANDARD_TARIFF, fee_share=Decimal("0.1"), tiers=(flat_tier,))
    )
    assert rows(model.ledger, "courier_key", "courier_order_sum")[0] == ("c1", 2100)
    assert rows(model.settlement, "order_processing_fee", "restaurant_reward_sum")[
        1
    ] == (37, 213)


def test_rebuild_applies_new_tariff_to_existing_rows(example, warehouse):
    refresh(warehouse, example, [tables.SETTLEMENT_REPORT])
    low_fee_tariff = replace(STANDARD_TARIFF, fee_share=Decimal("0.1"))
    refresh(
        warehouse,
        example,
        [tables.SETTLEMENT_REPORT],
        tariff=low_fee_tariff,
        rebuild=True,
    )
    assert rows(warehouse.read(tables.SETTLEMENT_REPORT), "order_processing_fee") == [
        (20,),
        (37,),
    ]


def test_deduplication_keeps_latest_valid_row_and_quarantines_invalid_rows(
    spark, extracts, warehouse
):
    items = [
        make_item("p1", 1, 10),
        make_item("p1", 2, 20),
        make_item("p1", None, 30),
        None,
    ]
    items += [
        make_item("p2", 2_000_000_000, 1_000_000),
        make_item("p3", 1, 5, name=None),
    ]
    events = [
        make_transaction("o1", p1=(1, 1), p2=(0, 0), p3=(0, 0)),
        make_transaction("o1", p1=(2, "2.005")),
        make_transaction("o1", p1=(3, "n/a")),
        make_transaction("o1"),
        {**make_transaction("o1"), "event_value": ""},
    ]
    source_tables = EXAMPLE_SOURCES | {
        "order_docs": [order("o1", items=items)],
        "bonus_outbox": events,
    }
    refresh(
        warehouse,
        Sources.in_folder(spark, extracts(**source_tables)),
        [tables.FCT_PRODUCT_SALES],
    )

    sales_df = warehouse.read(tables.FCT_PRODUCT_SALES)
    assert rows(sales_df, "product_key", "total_sum", "bonus_grant") == [
        ("p1", 40, Decimal("2.01"))
    ]
    assert rows(warehouse.quarantine(tables.FCT_PRODUCT_SALES), "problems") == [
        ("missing count",),
        ("missing product_key; missing price; missing count",),
        ("total_sum too large",),
    ]
    assert rows(warehouse.quarantine(tables.PARSED_PAYMENTS), "problems") == [
        *(("malformed event",), ("missing bonus_grant",), ("no payments",))
    ]
    assert rows(warehouse.quarantine(tables.PRODUCT_OBSERVATIONS), "stray") == [
        ("o1/3",),
        ("o1/5",),
    ]
