"""Incremental loading of a table from other warehouse tables.

A table's cursor stores the last processed load sequence number for each input. Sequence numbers
increase on both inserts and updates, so an updated document propagates to all downstream tables.
A mart's cursor also stores the tariff version used to price it.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffinhouse.functions.times import month_start
from tiffinhouse.model.tariff import TariffStore, Tariff
from tiffinhouse.operators.joins import union_all
from tiffinhouse.operators.membership import build_bloom_filter, filter_bloom_matches
from tiffinhouse.runtime.scratch import materialize, temporary_path
from tiffinhouse.storage.scope import Scope, RowFilter, everything
from tiffinhouse.storage.spec import ForeignKey, TableSpec
from tiffinhouse.storage.table import Snapshot
from tiffinhouse.storage.warehouse import Warehouse

# Once changes reach this fraction of the largest input, a bulk load is cheaper than finding
# only the affected rows.
BULK_SHARE = 0.2

_TARIFF_KEY = "pay_terms"
_MAX_DAYS_IN_MONTH = 31


@dataclass(frozen=True)
class TableLoad:
    """Defines how `table` is loaded from `inputs`. If `priced`, it also depends on the tariff."""

    table: TableSpec
    inputs: tuple[TableSpec, ...]
    write: Callable[["Increment"], None]
    priced: bool = False

    def run(self, warehouse: Warehouse, rebuild: bool = False) -> None:
        """Write the data, then save the cursor. No-op if nothing changed, unless `rebuild` is set."""
        inputs = {spec: warehouse.table(spec).snapshot() for spec in self.inputs}
        cursor = {} if rebuild else warehouse.cursors.get(self.table.name)
        next_cursor = {spec.name: snapshot.seq for spec, snapshot in inputs.items()}
        tariff = None
        if self.priced:
            next_cursor[_TARIFF_KEY], tariff = TariffStore(warehouse).in_force()
            cursor = (
                cursor if cursor.get(_TARIFF_KEY) == next_cursor[_TARIFF_KEY] else {}
            )
        if next_cursor == cursor:
            return
        with ExitStack() as exit_stack:
            self.write(
                Increment(warehouse, self.table, inputs, cursor, tariff, exit_stack)
            )
        warehouse.cursors.save(self.table.name, next_cursor)


class Increment:
    """Input snapshots taken at the start of a run, and their changes since the saved cursor."""

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        inputs: dict[TableSpec, Snapshot],
        cursor: dict[str, int],
        tariff: Tariff | None,
        exit_stack: ExitStack,
    ):
        self.target = warehouse.table(spec)
        self.tariff = tariff
        self._inputs = inputs
        self._changes = (
            {x: s.since(cursor[x.name]) for x, s in inputs.items()}
            if cursor
            else inputs
        )
        self._scratch = exit_stack
        changed_size = sum(changes.size for changes in self._changes.values())
        max_input_size = max(snapshot.size for snapshot in inputs.values())
        self.starts_over = not cursor
        self.in_bulk = self.starts_over or changed_size >= BULK_SHARE * max_input_size

    def read(self, spec: TableSpec, within: RowFilter = everything) -> DataFrame:
        return self._inputs[spec].accepted(within)

    def changes(self, spec: TableSpec) -> Snapshot:
        """Return the input's loads that the target table has not processed yet."""
        return self._changes[spec]

    def scope(self, rows: DataFrame, *columns: str) -> Scope:
        """Materialize `rows` until the run ends, for filtering other tables on `columns`."""
        return Scope.store(rows, columns, self._new_path())

    def affected(
        self, *key: str, changed: Callable[["Increment"], list[DataFrame]] | None = None
    ) -> RowFilter:
        """Return a filter for the rows that this run must recompute.

        Rows are matched on `key` against the result of `changed` or, by default, against the rows
        added to or removed from any input.
        """
        if self.in_bulk:
            return everything
        dfs = (
            changed(self)
            if changed
            else [self.changes(x).touched() for x in self._inputs]
        )
        return self.keys(dfs, *key).matching(*key)

    def roughly_affected(
        self, *key: str, changed: Callable[["Increment"], list[DataFrame]]
    ) -> RowFilter:
        """Approximate `affected` with a Bloom filter to avoid shuffling rows in a bulk load.

        False positives are the same in every table, so recomputing them does not change the result.
        """
        if self.starts_over:
            return everything
        keys = union_all(df.select(*key) for df in changed(self))
        bloom_filter = materialize(build_bloom_filter(keys, key), self._new_path())
        return lambda rows: filter_bloom_matches(rows, bloom_filter, key)

    def keys(self, dfs: Sequence[DataFrame], *key: str) -> Scope:
        """Return a scope of the distinct `key` values across `dfs`."""
        return self.scope(union_all(df.select(*key) for df in dfs).distinct(), *key)

    def read_months(
        self, spec: TableSpec, time: str, months: Scope, *key: str
    ) -> DataFrame:
        """Read the input rows that match `months` on `key` and on the month of the `time` column."""
        in_range = months.during(time, "month_start", _MAX_DAYS_IN_MONTH)
        key_filter = months.matching(*key, "month_start")
        month = month_start(time)
        return self.read(
            spec,
            lambda df: key_filter(df.where(in_range).withColumn("month_start", month)),
        )

    def link(
        self,
        updates: DataFrame,
        resolve: Callable[..., DataFrame],
        *links: ForeignKey,
        made_from: DataFrame | None = None,
    ) -> None:
        """Resolve foreign keys and write the result, for `updates` and rows whose parents changed.

        Keys are resolved by `resolve(rows, *parents)`. If `updates` is expensive to compute, pass
        a cheaper DataFrame with the same ids as `made_from`.
        """
        snapshot = self.target.snapshot()
        id_source = updates if made_from is None else made_from
        if snapshot.loads:
            retries = [snapshot.rows()] if self.starts_over else self._retries(links)
            updates = _overlay_by_id(updates, id_source.select("id"), retries)
        if self.in_bulk:
            return self.target.upsert(
                resolve(updates, *(self.read(fk.parent) for fk in links))
            )
        scope = self.scope(updates, "id", *(fk.key for fk in links))
        parents = [
            self.read(fk.parent, scope.matching(**{fk.parent_key: fk.key}))
            for fk in links
        ]
        return self.target.replace(
            resolve(scope.rows, *parents), within=scope.matching("id")
        )

    def _new_path(self) -> str:
        return self._scratch.enter_context(
            temporary_path(self.target.spark, self.target.spec.name)
        )

    def _retries(self, links: Sequence[ForeignKey]) -> list[DataFrame]:
        """Return the target rows whose foreign keys must be resolved again.

        A quarantined row is retried when its parent arrives. An accepted row is rechecked only when
        an existing parent is removed or changes its key, so new parents do not trigger a table
        scan. A bulk load retries all quarantined rows.
        """
        snapshot = self.target.snapshot()
        retries = [snapshot.held()] if snapshot.held_count and self.in_bulk else []
        for fk in links:
            changes = self.changes(fk.parent)
            if not changes.loads:
                continue
            changed_keys = changes.moved(fk.parent_key).withColumnRenamed(
                fk.parent_key, fk.key
            )
            if snapshot.held_count and not self.in_bulk:
                retries.append(
                    snapshot.held(self.keys([changed_keys], fk.key).matching(fk.key))
                )
            if not changes.only_inserts:
                stale_keys = changed_keys.join(changes.superseded(), "id", "semi")
                retries.append(
                    snapshot.accepted(self.scope(stale_keys, fk.key).matching(fk.key))
                )
        return retries


def _overlay_by_id(
    updates: DataFrame, update_ids: DataFrame, existing: Sequence[DataFrame]
) -> DataFrame:
    """Return one row per `id`, preferring `updates` over `existing`. `updates` is not shuffled."""
    if not existing:
        return updates
    deduplicated = union_all(existing).select(*updates.columns).dropDuplicates(["id"])
    return updates.unionByName(deduplicated.join(update_ids, "id", "left_anti"))
