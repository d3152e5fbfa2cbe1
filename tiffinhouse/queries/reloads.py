"""Incremental loads across a period close.

Each job loads the data from before `close` into a new warehouse, applies the rest as a second
load, and reports the result. Use them to dry-run a period close on real extracts without
modifying the production warehouse.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE, coalesce_zero, total
from tiffinhouse.functions.times import timestamp_literal, month_start
from tiffinhouse.model import tables
from tiffinhouse.model.documents import get_latest_deliveries, parse_staged_documents
from tiffinhouse.model.marts import (
    RESTAURANT_DAY_KEY,
    ledger_month_start,
    build_payables,
)
from tiffinhouse.model.periods import LAST_DAY, QUARTER_CLOSE
from tiffinhouse.model.tariff import STANDARD_TARIFF, TariffStore, Tariff
from tiffinhouse.model.views import DerivedModel, StoredModel
from tiffinhouse.operators.constraints import IS_VALID, ConstraintViolation
from tiffinhouse.operators.joins import union_all
from tiffinhouse.operators.merge import (
    INSERTED,
    RETAINED,
    UNCHANGED,
    UPDATED,
    diff_rows,
)
from tiffinhouse.plans.backlog import get_load_status
from tiffinhouse.plans.controls import control_sum, count, get_table_totals
from tiffinhouse.plans.key_registry import ORDER_NUMBERS, register_keys
from tiffinhouse.plans.marts import rebuild_settlement_month, write_ledger_strict
from tiffinhouse.plans.refresh import LOADS_BY_TABLE, load_downstream_tables, refresh
from tiffinhouse.plans.staging import stage_by_cursor, write_next_batch
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.cursor_scans import INITIAL_CURSOR_TS, LAST_TS_KEY
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import (
    DELIVERY_FIELDS,
    DELIVERY_MEASURES,
    ORDER_SCHEMA,
    pick,
)
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.table import LOAD_SEQ, Snapshot
from tiffinhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERY_AMOUNTS = TableSpec(
    "model",
    "delivery_amounts",
    pick(DELIVERY_FIELDS, "delivery_id", *DELIVERY_MEASURES),
    key=("delivery_id",),
)
_SETTLEMENT_MEASURES = ("orders_count", "orders_total_sum", "restaurant_reward_sum")


def refresh_warehouse_incremental(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Return payables after an initial load and an incremental load from the saved cursors."""
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    refresh(warehouse, sources.written_before(close), tables.MART_TABLES)
    refresh(warehouse, sources, tables.MART_TABLES)
    return build_payables(*map(warehouse.read, tables.MART_TABLES)).drop(
        "order_processing_fee"
    )


def refresh_warehouse_small_step(
    spark: SparkSession, source_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Count rows added and removed per table by an incremental load from `last_day` onward.

    All data that arrived earlier is loaded first. Each load logs its read and written row counts.
    """
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    refresh(warehouse, sources.arrived_before(last_day))
    baselines = {
        spec: warehouse.table(spec).snapshot() for spec in tables.PUBLISHED_TABLES
    }
    refresh(warehouse, sources)

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        baseline = baselines[table.spec]
        amount_column = tables.CONTROL_TOTAL_COLUMNS.get(table.spec)
        return {
            "rows_before": count(baseline.accepted_count),
            "sum_before": control_sum(baseline, amount_column),
            "control_sum": control_sum(table, amount_column),
        }

    def get_changes_since(baseline: Snapshot) -> DataFrame:
        key = F.array(
            *(F.col(name).cast("string") for name in baseline.spec.public_key)
        )
        changes = baseline.table.snapshot().since(baseline.seq).signed()
        return changes.select(
            F.lit(baseline.spec.name).alias("table_name"), key.alias("key"), "sign"
        )

    by_key = union_all(map(get_changes_since, baselines.values())).groupBy(
        "table_name", "key"
    )
    net_changes = by_key.agg(F.sum("sign").alias("net")).groupBy("table_name")
    net_changes = net_changes.agg(
        F.expr("count_if(net > 0) as added"), F.expr("count_if(net < 0) as removed")
    )
    totals = get_table_totals(warehouse, tables.PUBLISHED_TABLES, get_metrics)
    return totals.join(net_changes, "table_name", "left").select(
        "table_name",
        "rows_before",
        coalesce_zero("added").alias("added_rows"),
        coalesce_zero("removed").alias("removed_rows"),
        "stored_rows",
        "sum_before",
        "control_sum",
    )


def change_pay_terms(
    spark: SparkSession,
    source_dir: str,
    close: date = QUARTER_CLOSE,
    fee_share: str = "0.20",
    tip_share: str = "0.50",
    tiers: str = STANDARD_TARIFF.settings()["tiers"],
) -> DataFrame:
    """Compare payables before and after replacing the given trial tariff with the standard one."""
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    trial_tariff = Tariff.from_settings(
        {"fee_share": fee_share, "tip_share": tip_share, "tiers": tiers}
    )
    refresh(
        warehouse,
        sources.written_before(close),
        tables.MART_TABLES,
        tariff=trial_tariff,
    )
    refresh(warehouse, sources, tables.MART_TABLES)
    old_payables = build_payables(*map(warehouse.read, tables.MART_TABLES))

    TariffStore(warehouse).store(STANDARD_TARIFF)
    load_downstream_tables(warehouse, tables.MART_TABLES)
    key = ["mart", "payee_key", "period_start"]
    return diff_rows(
        old_payables, build_payables(*map(warehouse.read, tables.MART_TABLES)), key
    ).select(
        *(F.coalesce("old", "new")[name].alias(name) for name in key),
        *(
            F.col(f"{side}.order_processing_fee").alias(f"{side}_fee")
            for side in ("old", "new")
        ),
        *(
            F.col(f"{side}.reward_sum").alias(f"{side}_reward")
            for side in ("old", "new")
        ),
        (coalesce_zero("new.reward_sum") - coalesce_zero("old.reward_sum"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("adjustment"),
    )


def warehouse_load_status(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Return each staging load's cursor and backlog at the close and after catching up.

    The first run skips ranks and accounts, to show the status of loads that have never run.
    """
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    runs = (
        (
            sources.written_before(close),
            (tables.STG_BONUS_EVENTS, *tables.ORDER_STAGING_TABLES),
        ),
        (sources, tables.BONUS_STAGING_TABLES + tables.ORDER_STAGING_TABLES),
    )
    reports = []
    for run_no, (run_sources, specs) in enumerate(runs, start=1):
        refresh(warehouse, run_sources, specs)
        reports.append(
            get_load_status(warehouse, sources).withColumn("run_no", F.lit(run_no))
        )
    columns = (
        "run_no",
        "table_name",
        "last_loaded_id",
        "last_loaded_ts",
        "pending_rows",
    )
    return union_all(reports).select(*columns)


def replay_safe_load(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Return staged orders after replaying a second load interrupted before saving its cursor.

    `first_id` is the surrogate key assigned to the order by the first load.
    """
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    spec = tables.STG_ORDERS
    stage_by_cursor(warehouse, sources.written_before(close), spec)
    initial_ids = warehouse.read(spec).select(
        "object_id", F.col("id").alias("first_id")
    )

    write_next_batch(warehouse, sources, spec)
    restarted = Warehouse(spark, warehouse.path)
    stage_by_cursor(restarted, sources, spec)
    staged = parse_staged_documents(
        restarted.read(spec), pick(ORDER_SCHEMA, "final_status")
    )
    return (
        staged.withColumnRenamed("_id", "object_id")
        .join(initial_ids, "object_id", "left")
        .select(
            "id",
            "first_id",
            "object_id",
            "update_ts",
            "read_seq",
            "final_status",
            F.col("first_id").isNotNull().alias("in_first_run"),
            timestamp_literal(
                restarted.cursors.get(spec.name).get(LAST_TS_KEY, INITIAL_CURSOR_TS)
            ).alias(LAST_TS_KEY),
        )
    )


def late_parent_retry(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Return orders missing a restaurant or user at the close, and whether a retry loaded them."""
    warehouse = Warehouse(spark)
    sources = Sources.in_folder(spark, source_dir)
    refresh(warehouse, sources.known_before(close), [tables.DM_ORDERS])
    quarantined = (
        warehouse.quarantine(tables.DM_ORDERS)
        .dropna(subset=["order_ts", "order_status"])
        .select(
            "order_key",
            F.col("restaurant_id").isNull().alias("missing_restaurant"),
            F.col("user_id").isNull().alias("missing_user"),
        )
    )
    refresh(warehouse, sources, [tables.DM_ORDERS])
    loaded = warehouse.read(tables.DM_ORDERS).select("order_key", "order_status")
    return quarantined.join(loaded, "order_key", "left").select(
        *quarantined.columns,
        F.col("order_status").isNotNull().alias("resolved"),
        "order_status",
    )


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Return each order's surrogate key, assigned in arrival order, and its load number."""
    warehouse = Warehouse(spark)
    orders = Sources.in_folder(spark, source_dir)["order_docs"]
    read_before_close = F.col("read_at") < timestamp_literal(close)
    register_keys(
        warehouse.table(ORDER_NUMBERS), orders.where(read_before_close), load_no=1
    )
    register_keys(
        warehouse.table(ORDER_NUMBERS), orders.where(~read_before_close), load_no=2
    )
    return warehouse.read(ORDER_NUMBERS)


def upsert_change_log(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Upsert records read after the close and return each delivery's amounts and merge action."""
    warehouse = Warehouse(spark)
    records = Sources.in_folder(spark, source_dir)["delivery_records"]
    table = warehouse.table(DELIVERY_AMOUNTS)
    read_before_close = F.col("read_at") < timestamp_literal(close)
    table.upsert(
        get_latest_deliveries(records.where(read_before_close), *DELIVERY_MEASURES)
    )

    batch = materialize(
        get_latest_deliveries(records.where(~read_before_close), *DELIVERY_MEASURES)
    )
    before = table.snapshot()
    table.upsert(batch)

    # Infer each action from the written and superseded rows to avoid recomputing the merge.
    after = table.snapshot()
    superseded = (
        after.since(before.seq)
        .superseded()
        .selectExpr("delivery_id", "struct(*) as old")
    )
    batch_keys = batch.select("delivery_id", F.lit(True).alias("offered"))
    joined = (
        after.rows()
        .join(superseded, "delivery_id", "left")
        .join(batch_keys, "delivery_id", "left")
    )
    was_written = F.col(LOAD_SEQ) > before.seq
    action = F.when(F.col("old").isNotNull(), UPDATED).when(was_written, INSERTED)
    old_values = [
        F.when(was_written, F.col("old")[name])
        .otherwise(F.col(name))
        .alias(f"old_{name}")
        for name in ("rate", "tip_sum")
    ]
    action = (
        action.when(F.col("offered"), UNCHANGED).otherwise(RETAINED).alias("action")
    )
    return joined.select("delivery_id", action, *DELIVERY_MEASURES, *old_values)


def upsert_measures_only(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Recompute the settlement. Rows that `existed` at the close keep their restaurant name."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = _load_settlement_as_of(close, spark, sources)
    at_close = warehouse.read(tables.SETTLEMENT_REPORT)
    at_close = at_close.select(*RESTAURANT_DAY_KEY, F.lit(True).alias("existed"))
    warehouse.table(tables.SETTLEMENT_REPORT).replace(DerivedModel(sources).settlement)
    merged = warehouse.read(tables.SETTLEMENT_REPORT).join(
        at_close, RESTAURANT_DAY_KEY, "left"
    )
    existed = F.col("existed").isNotNull().alias("existed")
    return merged.select(
        *RESTAURANT_DAY_KEY, "restaurant_name", *_SETTLEMENT_MEASURES, existed
    )


def backfill_settlement_month(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    close: date = QUARTER_CLOSE,
    month: date | None = None,
) -> DataFrame:
    """Return the settlement as of the close, with one `month` backfilled.

    `month` defaults to the last month before the close. With `warehouse_dir`, this repairs that
    warehouse's mart instead: the model is refreshed from the extracts and only that month is
    rebuilt from it. Other months are updated by the next refresh.
    """
    month = (month or close - timedelta(days=1)).replace(day=1)
    sources = Sources.in_folder(spark, source_dir)
    if warehouse_dir:
        warehouse = Warehouse.existing(spark, warehouse_dir)
        refresh(warehouse, sources, LOADS_BY_TABLE[tables.SETTLEMENT_REPORT].inputs)
        model = StoredModel(warehouse)
    else:
        warehouse = _load_settlement_as_of(close, spark, sources)
        model = DerivedModel(sources)
    rebuild_settlement_month(warehouse, model, month)
    rebuilt = (month_start("settlement_date") == month).alias("rebuilt")
    return warehouse.read(tables.SETTLEMENT_REPORT).select(
        *RESTAURANT_DAY_KEY, *_SETTLEMENT_MEASURES, rebuilt
    )


def courier_ledger_strict(
    spark: SparkSession, source_dir: str, close: date = QUARTER_CLOSE
) -> DataFrame:
    """Count candidate and stored ledger rows per month, running the second load in strict mode.

    Any constraint violation rejects the entire batch. The violated constraints are logged, and the
    affected months show zero stored rows.
    """
    warehouse = Warehouse(spark)
    candidates = materialize(
        DerivedModel(Sources.in_folder(spark, source_dir)).courier_months
    )
    warehouse.table(tables.COURIER_LEDGER).upsert(
        candidates.where(ledger_month_start() < close)
    )
    try:
        write_ledger_strict(warehouse, candidates.where(ledger_month_start() >= close))
    except ConstraintViolation as error:
        log.warning("%s", error)

    month_key = ("settlement_year", "settlement_month")
    violation_flags = candidates.selectExpr(*month_key, f"not {IS_VALID} as violating")
    stored = warehouse.read(tables.COURIER_LEDGER).select(
        *month_key, "courier_reward_sum"
    )
    return (
        union_all([violation_flags, stored])
        .groupBy(*month_key)
        .agg(
            F.count("violating").alias("candidate_rows"),
            F.count_if("violating").alias("violating_rows"),
            F.count("courier_reward_sum").alias("stored_rows"),
            total("courier_reward_sum").alias("stored_reward"),
        )
    )


def _load_settlement_as_of(
    close: date, spark: SparkSession, sources: Sources
) -> Warehouse:
    warehouse = Warehouse(spark)
    model_at_close = DerivedModel(sources.known_before(close))
    warehouse.table(tables.SETTLEMENT_REPORT).replace(model_at_close.settlement)
    return warehouse
