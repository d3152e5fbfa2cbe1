"""Warehouse storage: a root directory with one subdirectory per layer, plus the state table."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.operators.constraints import (
    find_duplicate_keys,
    explode_errors,
    orphaned_stretches,
    orphans,
    raise_on_violations,
)
from tiffinhouse.operators.joins import union_all
from tiffinhouse.runtime.files import Directory
from tiffinhouse.runtime.scratch import new_scratch_path
from tiffinhouse.runtime.session import configure_session
from tiffinhouse.storage.cursors import CursorStore
from tiffinhouse.storage.scope import Scope, everything
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN, TableSpec
from tiffinhouse.storage.table import ACCEPTED, HELD, Snapshot, Table


class Warehouse:
    """The warehouse at `path`, or a new, empty one in the shared checkpoint directory.

    With `strict`, an invalid row raises `ConstraintViolation` instead of being quarantined, and
    the table and cursor are left unchanged. A late-arriving parent does not make a row invalid.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, *, strict: bool = False
    ):
        self.spark = configure_session(spark)
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "warehouse")
        )
        self.cursors = CursorStore(spark, f"{self.path}/state/load_cursors")
        self._strict = strict

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Open an existing warehouse or raise, so a mistyped path is not read as an empty one."""
        if not Directory(spark, path).names():
            raise FileNotFoundError(f"no warehouse has been loaded at {path}")
        return cls(spark, path)

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.path}/{spec.layer}/{spec.name}"
        return Table(self.spark, path, spec, partial(self._audit, spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current snapshot. Later loads do not affect the result."""
        return (
            self.table(spec)
            .snapshot()
            .accepted()
            .drop(INVALID_ROW_ID_COLUMN, *spec.carried)
        )

    def quarantine(self, spec: TableSpec) -> DataFrame:
        """Return a table's quarantined rows with their `problems` column."""
        return self.table(spec).snapshot().held()

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register each table's current snapshot as a temporary view named after the table."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(spec.name)

    def _audit(
        self, spec: TableSpec, load: Snapshot, metrics: Mapping[str, Any]
    ) -> None:
        violations = []
        if spec.audited:
            added_scope = Scope(load.scan([ACCEPTED]), metrics)
            # Only join with the parent tables to count violating rows if this precheck fails.
            if union_all(
                self._broken_keys(spec, added_scope, orphaned_stretches)
            ).count():
                violations += self._broken_keys(spec, added_scope, orphans)
        if self._strict:
            is_missing_parent = F.col("problem").isin(
                [link.missing for link in spec.links]
            )
            violations.append(
                explode_errors(load.scan([HELD]))
                .where(~is_missing_parent)
                .select("problem")
            )
        if violations:
            raise_on_violations(spec.name, union_all(violations))

    def _broken_keys(
        self, spec: TableSpec, added_scope: Scope, find_orphans: Callable
    ) -> list[DataFrame]:
        """Find uniqueness and foreign key violations in the added rows.

        A merge retires the existing row for each key it adds, so only added rows can be duplicates.
        """
        violations = {
            "repeated key": find_duplicate_keys(added_scope.rows, *spec.public_key)
        }
        for link in spec.links:
            parent = self.table(link.parent).snapshot()
            should_prefilter = parent.size > 10 * added_scope.size
            parent_filter = (
                added_scope.matching(id=link.surrogate)
                if should_prefilter
                else everything
            )
            orphans_df = find_orphans(
                added_scope.rows, link.surrogate, parent.accepted(parent_filter), "id"
            )
            violations[f"dangling {link.surrogate}"] = orphans_df
        return [
            df.select(F.lit(name).alias("problem")) for name, df in violations.items()
        ]
