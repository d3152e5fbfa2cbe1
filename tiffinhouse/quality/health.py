"""Warehouse health checks: quarantine counts, key integrity, reconciliation and source lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import total
from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.functions.times import month_start
from tiffinhouse.model.marts import build_payables
from tiffinhouse.model.tables import ALL_TABLES, DELIVERY_INBOX, MART_TABLES
from tiffinhouse.model.views import DerivedModel, StoredModel
from tiffinhouse.operators.constraints import (
    ERRORS_COLUMN,
    find_duplicate_keys,
    explode_errors,
)
from tiffinhouse.operators.joins import lookup_join, union_all
from tiffinhouse.operators.merge import UNCHANGED, diff_rows
from tiffinhouse.plans.backlog import compute_backlog, get_load_status
from tiffinhouse.plans.refresh import refresh
from tiffinhouse.plans.staging import CURSOR_LOADS
from tiffinhouse.sources.cursor_scans import read_saved_cursor
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse


def quarantine_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count quarantined rows by table and error. A row can have several errors.

    Without `warehouse_dir`, a new warehouse is loaded from the extracts first.
    """
    warehouse = _get_loaded_warehouse(spark, source_dir, warehouse_dir)
    quarantined = union_all(
        warehouse.quarantine(spec).select(
            F.lit(spec.name).alias("table_name"), ERRORS_COLUMN
        )
        for spec in ALL_TABLES
    )
    return (
        explode_errors(quarantined)
        .groupBy("table_name", "problem")
        .agg(F.count("*").alias("held_rows"))
    )


def verify_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations of each table's not-null, unique and foreign key constraints.

    Loads validate only the rows they add. This scans full tables, for use after a restore or repair.
    Without `warehouse_dir`, a new warehouse is loaded from the extracts first.
    """
    warehouse = _get_loaded_warehouse(spark, source_dir, warehouse_dir)
    columns = ("table_name", "rule", "violations")
    return union_all(
        violations.agg(F.lit(spec.name), F.lit(rule), F.count("*")).toDF(*columns)
        for spec in (*ALL_TABLES, DELIVERY_INBOX)
        for rule, violations in _find_violations(warehouse, spec).items()
    )


def reconcile_marts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the stored payables with a full recompute from the extracts, by mart and month.

    The marts are maintained incrementally, so run this before paying out. Without `warehouse_dir`,
    a new warehouse is loaded from the extracts first.
    """
    stored = StoredModel(
        _get_loaded_warehouse(spark, source_dir, warehouse_dir, MART_TABLES)
    )
    derived = DerivedModel(Sources.in_folder(spark, source_dir), stored.tariff)
    diff = diff_rows(
        build_payables(stored.settlement, stored.ledger),
        build_payables(derived.settlement, derived.ledger),
        ["mart", "payee_key", "period_start"],
    )
    coalesced = diff.withColumn("row", F.coalesce("old", "new"))
    return coalesced.groupBy(
        "row.mart", month_start("row.period_start").alias("month_start")
    ).agg(
        F.count("old").alias("stored_rows"),
        F.count_if(F.col("action") != UNCHANGED).alias("differing_rows"),
        total("old.reward_sum").alias("stored_reward"),
        total("new.reward_sum").alias("recomputed_reward"),
    )


def source_backlog(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the saved cursor and pending row count for each source table and collection.

    Cursors come from the warehouse if `warehouse_dir` is given, otherwise from `load_cursors`.
    """
    sources = Sources.in_folder(spark, source_dir)
    if warehouse_dir:
        status = get_load_status(Warehouse.existing(spark, warehouse_dir), sources)
    else:
        status = union_all(
            compute_backlog(
                sources, spec, read_saved_cursor(sources["load_cursors"], load.source)
            )
            for spec, load in CURSOR_LOADS.items()
        )
    return status.selectExpr(
        "source_table",
        "coalesce(string(last_loaded_id), string(last_loaded_ts)) as saved_cursor",
        "high_water_mark",
        "pending_rows + late_rows as pending_rows",
    )


def _get_loaded_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    needed: tuple[TableSpec, ...] = ALL_TABLES,
) -> Warehouse:
    if warehouse_dir:
        return Warehouse.existing(spark, warehouse_dir)
    warehouse = Warehouse(spark)
    refresh(warehouse, Sources.in_folder(spark, source_dir), needed)
    return warehouse


def _find_violations(warehouse: Warehouse, spec: TableSpec) -> dict[str, DataFrame]:
    df = warehouse.read(spec)
    violations = {
        "no nulls": df.where(~all_not_null(*df.drop(*spec.optional).columns)),
        "unique key": find_duplicate_keys(df, *spec.public_key),
    }
    if spec.generates_id:
        violations["unique id"] = find_duplicate_keys(df, "id")
    for fk in spec.links:
        parents = warehouse.read(fk.parent).select("id", fk.parent_key)
        join_keys = (fk.surrogate, fk.key)
        violations[f"link to {fk.parent.name}"] = lookup_join(
            df, parents.toDF(*join_keys), *join_keys, how="anti"
        )
    return violations
