"""Refresh warehouse tables in dependency order."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tiffinhouse.model.tables import ALL_TABLES, STG_COURIERS, STG_DELIVERIES
from tiffinhouse.model.tariff import TariffStore, Tariff
from tiffinhouse.plans import delivery_model, marts, order_model, staging
from tiffinhouse.sources.api_window import ApiWindow
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.warehouse import Warehouse

LOADS_BY_TABLE = {
    load.table: load for load in order_model.LOADS + delivery_model.LOADS + marts.LOADS
}


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    tables: Iterable[TableSpec] = ALL_TABLES,
    *,
    limit: int | None = None,
    window: ApiWindow | None = None,
    tariff: Tariff | None = None,
    rebuild: bool = False,
) -> dict[TableSpec, int]:
    """Load `tables` and all their upstream dependencies from the sources.

    `limit` caps the rows read from each table and collection, and `window` filters deliveries.
    If given, `tariff` is saved in the warehouse and applies to this and all later loads. `rebuild`
    fully recomputes the model and the marts from staging.

    Returns the number of rows read by each staging load. Safe to retry after a failure: each
    table resumes from its own cursor.
    """
    if tariff:
        TariffStore(warehouse).store(tariff)

    def load_table(spec: TableSpec) -> int | None:
        if spec in LOADS_BY_TABLE:
            return LOADS_BY_TABLE[spec].run(warehouse, rebuild)
        if spec is STG_COURIERS:
            return staging.stage_couriers(warehouse, sources)
        if spec is STG_DELIVERIES:
            return staging.stage_deliveries(warehouse, sources, window)
        return staging.stage_by_cursor(warehouse, sources, spec, limit)

    results = _run_loads(
        warehouse,
        {spec: partial(load_table, spec) for spec in resolve_dependencies(tables)},
    )
    return {
        spec: row_count
        for spec, row_count in results.items()
        if spec not in LOADS_BY_TABLE
    }


def load_downstream_tables(
    warehouse: Warehouse,
    tables: Sequence[TableSpec],
    staging_updates: Mapping[TableSpec, DataFrame] | None = None,
) -> None:
    """Load only the given model and mart tables from data already in the warehouse.

    Any `staging_updates` are upserted into their staging tables first.
    """
    loads = {
        spec: partial(warehouse.table(spec).upsert, df)
        for spec, df in (staging_updates or {}).items()
    }
    for spec in resolve_dependencies(tables):
        if spec in tables:
            loads[spec] = partial(LOADS_BY_TABLE[spec].run, warehouse)
    _run_loads(warehouse, loads)


def resolve_dependencies(tables: Iterable[TableSpec]) -> list[TableSpec]:
    """Return `tables` and their transitive dependencies in topological order."""
    ordered = [
        table
        for spec in tables
        for table in (*resolve_dependencies(_inputs(spec)), spec)
    ]
    return list(dict.fromkeys(ordered))


def _inputs(spec: TableSpec) -> tuple[TableSpec, ...]:
    return LOADS_BY_TABLE[spec].inputs if spec in LOADS_BY_TABLE else ()


def _run_loads(
    warehouse: Warehouse, loads: Mapping[TableSpec, Callable]
) -> dict[TableSpec, int | None]:
    """Run independent loads concurrently so that small tables do not leave executors idle."""
    futures: dict[TableSpec, Future] = {}

    def run_after_dependencies(spec: TableSpec) -> int | None:
        for dependency in _inputs(spec):
            if dependency in loads:
                futures[dependency].result()
        return loads[spec]()

    with ThreadPoolExecutor(max_workers=len(ALL_TABLES)) as pool:
        for spec in loads:
            task = inheritable_thread_target(warehouse.spark)(run_after_dependencies)
            futures[spec] = pool.submit(task, spec)
    return {spec: future.result() for spec, future in futures.items()}
