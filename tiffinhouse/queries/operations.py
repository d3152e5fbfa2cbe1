"""Operational commands for a persistent warehouse that do not require a directory of extracts."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.model import tables
from tiffinhouse.model.tariff import TariffStore, Tariff
from tiffinhouse.plans.adoption import import_staging_export
from tiffinhouse.plans.controls import count, get_mart_totals, get_table_totals
from tiffinhouse.plans.live import LOOKBACK_DAYS, SourceSystems, refresh_from_systems
from tiffinhouse.plans.refresh import LOADS_BY_TABLE, load_downstream_tables
from tiffinhouse.storage.table import Snapshot
from tiffinhouse.storage.warehouse import Warehouse


def load_from_systems(
    spark: SparkSession,
    warehouse_dir: str,
    settings_file: str,
    run_date: date | None = None,
    look_back_days: int = LOOKBACK_DAYS,
    staging_only: bool = False,
) -> DataFrame:
    """Run an incremental load from the three source systems. Return staging row counts.

    `settings_file` is JSON with the connection settings of `bonus` (url, options), `orders` (uri,
    database), `couriers` and `deliveries` (url, headers). `run_date` defaults to today.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    systems = SourceSystems.from_settings(json.loads(Path(settings_file).read_text()))
    target_tables = tables.STAGING_TABLES if staging_only else tables.ALL_TABLES
    run_date = run_date or date.today()
    rows_read = refresh_from_systems(
        warehouse, systems, run_date, look_back_days, target_tables
    )

    def get_metrics(table: Snapshot) -> dict[str, Column]:
        return {
            "rows_read": count(rows_read[table.spec]),
            "refused_rows": count(table.held_count),
        }

    return get_table_totals(warehouse, tables.STAGING_TABLES, get_metrics)


def import_staging(
    spark: SparkSession, warehouse_dir: str, export_dir: str
) -> DataFrame:
    """Import staging tables, IDs and cursors from a legacy warehouse export.

    The next refresh builds the model and the marts from them, and fetches only new data.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    imported_tables = import_staging_export(warehouse, export_dir)
    return get_table_totals(
        warehouse,
        imported_tables,
        lambda table: {"last_id": count(table.last_id or None)},
    )


def repair_mart(spark: SparkSession, warehouse_dir: str, mart: str) -> DataFrame:
    """Rebuild one mart from the stored model. Return its monthly totals.

    This restores missing rows even if the model has not changed. Only rows that differ
    are written, and no other table is modified.
    """
    marts = {spec.name: spec for spec in tables.MART_TABLES}
    if mart not in marts:
        raise ValueError(f"{mart} is none of the marts: {', '.join(marts)}")
    warehouse = Warehouse.existing(spark, warehouse_dir)
    load = LOADS_BY_TABLE[marts[mart]]
    if not all(warehouse.cursors.get(spec.name) for spec in load.inputs):
        raise ValueError(f"the model that {mart} is built from has not been loaded")
    load.run(warehouse, rebuild=True)
    return get_mart_totals(warehouse).where(F.col("mart") == mart)


def set_pay_terms(
    spark: SparkSession,
    warehouse_dir: str,
    fee_share: str | None = None,
    tip_share: str | None = None,
    tiers: str | None = None,
) -> DataFrame:
    """Update the tariff and recompute all history in both marts. Return their monthly totals.

    Omitted settings keep their current values. Shares are decimals such as `0.25`. `tiers` lists
    `below:share:floor` in ascending order, as in `4.5:0.07:150,:0.10:200`.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    tariff_store = TariffStore(warehouse)
    settings = {"fee_share": fee_share, "tip_share": tip_share, "tiers": tiers}
    _, current_tariff = tariff_store.in_force()
    overrides = {name: value for name, value in settings.items() if value is not None}
    tariff_store.store(Tariff.from_settings(current_tariff.settings() | overrides))
    load_downstream_tables(warehouse, tables.MART_TABLES)
    return get_mart_totals(warehouse)
