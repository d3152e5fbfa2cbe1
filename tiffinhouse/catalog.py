"""Registry of runnable jobs and of commands for a persistent warehouse, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from tiffinhouse.learning import (
    abuse,
    cancellations,
    demand,
    ratings,
    recommendations,
    segments,
)
from tiffinhouse.quality import (
    bonus_audits,
    health,
    integrity,
    payloads,
    reconciliation,
)
from tiffinhouse.queries import (
    entry_points,
    operations,
    reloads,
    scans,
    streams,
    tables,
)
from tiffinhouse.reports import (
    couriers,
    customers,
    finance,
    history,
    households,
    orders,
    products,
)

_LOAD_MODULES = (entry_points, tables, reloads, scans, streams)
_CHECK_MODULES = (health, payloads, integrity, reconciliation, bonus_audits)
_REPORT_MODULES = (finance, couriers, orders, products, customers, households, history)
_MODEL_MODULES = (cancellations, ratings, demand, recommendations, segments, abuse)


def _discover_functions(
    dir_param: str, modules: Iterable[ModuleType]
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions defined in `modules` whose first parameters are `spark` and `dir_param`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", dir_param]
    }


JOBS = _discover_functions(
    "source_dir", _LOAD_MODULES + _CHECK_MODULES + _REPORT_MODULES + _MODEL_MODULES
)
COMMANDS = _discover_functions("warehouse_dir", [operations])
