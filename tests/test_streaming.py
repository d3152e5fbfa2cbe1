"""Tests for streaming job output between micro-batches and for failure recovery."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    parse_timestamp,
    order,
    rows,
    fail_before_cursor_commit,
    make_transaction,
)
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.streaming import monitors
from tiffinhouse.streaming.files import catch_up, read_stream, replay_in_batches
from tiffinhouse.streaming.sink import for_each_batch


@pytest.fixture
def land(spark, extracts, tmp_path):
    """Return a function that adds a file to a source table and returns that table's stream."""
    file_counter = itertools.count()

    def add_file(table: str, *records: dict):
        landing_dir = tmp_path / table
        landing_dir.mkdir(exist_ok=True)
        extract_path = f"{extracts(**{table: list(records)})}/{table}.parquet"
        shutil.copy(extract_path, landing_dir / f"{next(file_counter)}.parquet")
        return read_stream(spark, table, str(landing_dir))

    return add_file


def test_late_arriving_older_version_is_ignored(warehouse, land):
    for updated, status in [("2023-03-01", "CANCELLED"), ("2023-02-01", "CLOSED")]:
        stream = land("order_docs", order("o1", status=status, updated=updated))
        catch_up(monitors.keep_current_orders(warehouse, stream))
        assert rows(warehouse.read(monitors.CURRENT_ORDERS), "final_status") == [
            ("CANCELLED",)
        ]


def test_late_arriving_transaction_clears_overdue_flag(warehouse, land):
    def run_payment_matching(*events):
        catch_up(
            monitors.keep_payment_matches(
                warehouse, orders_stream, land("bonus_outbox", *events)
            )
        )
        return rows(warehouse.read(monitors.PAYMENT_MATCHES), "transactions", "overdue")

    orders_stream = land("order_docs", order("o1", "2023-01-10 12:00:00"))
    after_deadline = {
        **make_transaction("o1"),
        "event_ts": parse_timestamp("2023-01-10 12:15:00.000001"),
    }
    at_deadline = {
        **make_transaction("o1"),
        "event_ts": parse_timestamp("2023-01-10 12:15:00"),
    }
    assert run_payment_matching(after_deadline) == [(0, True)]
    assert run_payment_matching(at_deadline) == [(1, False)]


def test_micro_batch_replay_after_failure_is_idempotent(warehouse, land, monkeypatch):
    catch_up(monitors.keep_order_intake(warehouse, land("order_docs", order("o1"))))
    stream = land("order_docs", order("o1", status="CANCELLED"), order("o2"))

    fail_before_cursor_commit(monkeypatch, monitors.ORDER_INTAKE)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        catch_up(monitors.keep_order_intake(warehouse, stream))
    catch_up(monitors.keep_order_intake(warehouse, stream))
    counts = rows(
        warehouse.read(monitors.ORDER_INTAKE), "orders_count", "cancelled_orders"
    )
    assert counts == [(2, 1)]


def test_each_input_stream_is_read_once(warehouse, land):
    orders_stream = land("order_docs", order("o1"), order("o2"), order("o3"))
    writer = monitors.keep_payment_matches(
        warehouse, orders_stream, land("bonus_outbox", make_transaction("o1"))
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [source.numInputRows for source in query.recentProgress[0].sources] == [3, 1]


def test_replay_duplicates_some_rows_across_batches(spark, warehouse, extracts):
    batches = []

    def collect_batches(warehouse, accounts):
        return for_each_batch(
            warehouse, "test", lambda df: batches.append(set(rows(df))), accounts
        )

    sources = Sources.in_folder(
        spark, extracts(bonus_users=[{"id": n} for n in range(200)])
    )
    replay_in_batches(warehouse, sources, collect_batches, "bonus_users")
    assert len(batches) == 3 and len(set.union(*batches)) == 200 < sum(
        map(len, batches)
    )
