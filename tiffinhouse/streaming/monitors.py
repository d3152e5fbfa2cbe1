"""Live operational tables: current orders, order intake, payment matches and bonus accounts.

Incrementing a count is not idempotent. Each job therefore deduplicates its input by upserting it
into a keyed table, then recomputes the aggregates for only the groups that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tiffinhouse.functions.money import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    basket_value,
    coalesce_zero,
)
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import SECONDS_PER_MINUTE, TIMESTAMP_TYPE, period_start
from tiffinhouse.model.documents import order_field
from tiffinhouse.model.payments import parse_events
from tiffinhouse.operators.running import aggregate_forward_window
from tiffinhouse.operators.versions import latest
from tiffinhouse.plans.increment import Increment, TableLoad
from tiffinhouse.sources.cursor_scans import document_in_scope
from tiffinhouse.sources.schemas import (
    BALANCE_EVENT,
    CANCELLED,
    RANK_EVENT,
    TRANSACTION_EVENT,
)
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse
from tiffinhouse.streaming.sink import for_each_batch

REFRESH_INTERVAL_SECONDS = 15 * SECONDS_PER_MINUTE

CURRENT_ORDERS = TableSpec(
    "live",
    "current_orders",
    {
        "order_key": "string",
        "update_ts": TIMESTAMP_TYPE,
        "read_seq": "bigint",
        "final_status": "string",
        "restaurant_key": "string",
        "user_key": "string",
        "order_value": MONEY_TOTAL_TYPE,
    },
    key=("order_key",),
    newest_by=("update_ts", "read_seq"),
)


def keep_current_orders(
    warehouse: Warehouse, order_docs: DataFrame
) -> DataStreamWriter:
    """Upsert the latest version of each order, ignoring older versions that arrive late."""
    versions_df = order_docs.where(document_in_scope() & all_not_null("_id")).select(
        F.col("_id").alias("order_key"),
        *map(
            order_field,
            ("update_ts", "read_seq", "final_status", "restaurant_key", "user_key"),
        ),
        basket_value().alias("order_value"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        spec = CURRENT_ORDERS
        warehouse.table(spec).upsert(latest(batch_df, spec.key, spec.newest_by))

    return for_each_batch(warehouse, "current_orders", process_batch, versions_df)


_WINDOW_COLUMNS = {"window_start": TIMESTAMP_TYPE, "restaurant_key": "string"}
SEEN_ORDERS = TableSpec(
    "live",
    "seen_orders",
    {**_WINDOW_COLUMNS, "order_key": "string", "cancelled": "boolean"},
    key=(*_WINDOW_COLUMNS, "order_key"),
    newest_by=("cancelled",),
)
ORDER_INTAKE = TableSpec(
    "live",
    "order_intake",
    {**_WINDOW_COLUMNS, "orders_count": "bigint", "cancelled_orders": "bigint"},
    key=tuple(_WINDOW_COLUMNS),
)


def keep_order_intake(warehouse: Warehouse, order_docs: DataFrame) -> DataStreamWriter:
    """Count distinct orders, and those ever cancelled, per restaurant and 15-minute window."""
    windowed_orders_df = order_docs.select(
        period_start("date", REFRESH_INTERVAL_SECONDS).alias("window_start"),
        order_field("restaurant_key"),
        F.col("_id").alias("order_key"),
        F.col("final_status").eqNullSafe(CANCELLED).alias("cancelled"),
    ).dropna()

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = batch_df.groupBy(*SEEN_ORDERS.key).agg(
            F.max("cancelled").alias("cancelled")
        )
        warehouse.table(SEEN_ORDERS).upsert(deduplicated_df)
        TableLoad(ORDER_INTAKE, (SEEN_ORDERS,), _aggregate_order_intake).run(warehouse)

    return for_each_batch(warehouse, "order_intake", process_batch, windowed_orders_df)


def _aggregate_order_intake(run: Increment) -> None:
    affected_filter = run.affected(*ORDER_INTAKE.key)
    grouped_orders = run.read(SEEN_ORDERS, affected_filter).groupBy(*ORDER_INTAKE.key)
    counts = F.count("*").alias("orders_count"), F.count_if("cancelled").alias(
        "cancelled_orders"
    )
    run.target.replace(grouped_orders.agg(*counts), within=affected_filter)


_PLACED_ORDER_COLUMNS = {"order_key": "string", "order_ts": TIMESTAMP_TYPE}
PLACED_ORDERS = TableSpec(
    "live", "placed_orders", _PLACED_ORDER_COLUMNS, key=tuple(_PLACED_ORDER_COLUMNS)
)
PAYMENT_EVENTS = TableSpec(
    "live",
    "bookings",
    {"event_id": "bigint", "order_key": "string", "event_ts": TIMESTAMP_TYPE},
    key=("event_id",),
)
PAYMENT_MATCHES = TableSpec(
    "live",
    "payment_matches",
    {
        **_PLACED_ORDER_COLUMNS,
        "transactions": "bigint",
        "first_event_id": "bigint",
        "overdue": "boolean",
    },
    key=tuple(_PLACED_ORDER_COLUMNS),
)


def keep_payment_matches(
    warehouse: Warehouse, order_docs: DataFrame, outbox: DataFrame
) -> DataStreamWriter:
    """Flag orders with no bonus system transaction within one refresh interval.

    Matching uses event time, so a late-arriving transaction within the interval clears the flag.
    """
    placed_orders_df = order_docs.select(
        F.col("_id").alias("order_key"), order_field("order_ts")
    )

    def process_batch(orders_df: DataFrame, events_df: DataFrame) -> None:
        payments_df = parse_events(events_df, [TRANSACTION_EVENT], "order_id").select(
            *PAYMENT_EVENTS.columns
        )
        warehouse.table(PLACED_ORDERS).upsert(orders_df.distinct())
        warehouse.table(PAYMENT_EVENTS).upsert(payments_df.dropna())
        TableLoad(
            PAYMENT_MATCHES, (PLACED_ORDERS, PAYMENT_EVENTS), _match_payments
        ).run(warehouse)

    return for_each_batch(
        warehouse, "payment_matches", process_batch, placed_orders_df.dropna(), outbox
    )


def _match_payments(run: Increment) -> None:
    affected_filter = run.affected("order_key")
    payments_df = run.read(PAYMENT_EVENTS, affected_filter).select(
        "order_key",
        F.col("event_ts").alias("order_ts"),
        F.lit(1).alias("transactions"),
        F.col("event_id").alias("first_event_id"),
    )
    aggregates = {"transactions": F.sum, "first_event_id": F.min}
    orders_df = run.read(PLACED_ORDERS, affected_filter)
    matches_df = aggregate_forward_window(
        orders_df,
        payments_df,
        ["order_key"],
        "order_ts",
        REFRESH_INTERVAL_SECONDS,
        aggregates,
    )
    status_cols = {
        "transactions": coalesce_zero("transactions"),
        "overdue": F.col("transactions").isNull(),
    }
    run.target.replace(matches_df.withColumns(status_cols), within=affected_filter)


# The latest event per account in each category: balance update, rank update, transaction (one
# per order), and any other event.
ACCOUNT_EVENTS = TableSpec(
    "live",
    "account_events",
    {
        "account_id": "bigint",
        "sets": "string",
        "order_key": "string",
        "event_ts": TIMESTAMP_TYPE,
        "event_id": "bigint",
        "balance": MONEY_TYPE,
        "rank_id": "bigint",
    },
    key=("account_id", "sets", "order_key"),
    newest_by=("event_ts", "event_id"),
)
BONUS_ACCOUNTS = TableSpec(
    "live",
    "bonus_accounts",
    {
        "account_id": "bigint",
        "balance": MONEY_TYPE,
        "rank_id": "bigint",
        "orders_count": "bigint",
        "last_event_ts": TIMESTAMP_TYPE,
    },
    key=("account_id",),
)


def keep_bonus_accounts(warehouse: Warehouse, outbox: DataFrame) -> DataStreamWriter:
    """Maintain each account's latest balance and rank, distinct order count and last event time."""

    def process_batch(events_df: DataFrame) -> None:
        warehouse.table(ACCOUNT_EVENTS).upsert(_extract_account_events(events_df))
        TableLoad(BONUS_ACCOUNTS, (ACCOUNT_EVENTS,), _aggregate_bonus_accounts).run(
            warehouse
        )

    return for_each_batch(warehouse, "bonus_accounts", process_batch, outbox)


def _extract_account_events(outbox: DataFrame) -> DataFrame:
    event_type_by_column = {
        "order_key": TRANSACTION_EVENT,
        "balance": BALANCE_EVENT,
        "rank_id": RANK_EVENT,
    }
    fields = ("user_id", "order_id", "balance", "rank_id")
    events_df = parse_events(outbox, list(event_type_by_column.values()), *fields)
    events_df = events_df.where(all_not_null("account_id", "event_ts")).withColumns(
        {
            name: F.when(F.col("event_type") == event_type, F.col(name))
            for name, event_type in event_type_by_column.items()
        }
    )
    updated_field = F.when(all_not_null("balance"), "balance").when(
        all_not_null("rank_id"), "rank"
    )
    events_df = events_df.withColumn("sets", updated_field).select(
        *ACCOUNT_EVENTS.columns
    )
    return latest(events_df, ACCOUNT_EVENTS.key, ACCOUNT_EVENTS.newest_by)


def _aggregate_bonus_accounts(run: Increment) -> None:
    affected_filter = run.affected("account_id")
    grouped_events = run.read(ACCOUNT_EVENTS, affected_filter).groupBy("account_id")
    accounts_df = grouped_events.agg(
        F.max("balance").alias("balance"),
        F.max("rank_id").alias("rank_id"),
        F.count("order_key").alias("orders_count"),
        F.max("event_ts").alias("last_event_ts"),
    )
    run.target.replace(accounts_df, within=affected_filter)
