"""Keyed tables on plain Parquet.

Storage is append-only and merge-on-read. A load writes one new directory with its added rows and
tombstones, then commits a one-line manifest that makes the directory visible. Readers subtract the
tombstones from the added rows. As a result, the cost of a load is proportional to its changes,
failed loads are never visible, and downstream layers can read changes incrementally.

Rows that fail validation are also stored, but are quarantined and excluded from the table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.times import TIMESTAMP_TYPE
from tiffinhouse.operators.constraints import IS_VALID, ERRORS_COLUMN
from tiffinhouse.operators.joins import union_all
from tiffinhouse.operators.membership import (
    filter_bloom_matches,
    build_duplicate_key_filter,
    filter_bloom_misses,
)
from tiffinhouse.operators.merge import INSERTED, RETAINED, UPDATED, diff_rows
from tiffinhouse.operators.surrogates import assign_missing_ids
from tiffinhouse.runtime.files import Directory, Journal
from tiffinhouse.runtime.scratch import PARQUET_OPTIONS, materialize, temporary_path
from tiffinhouse.sources.schemas import to_ddl
from tiffinhouse.storage.scope import (
    Scope,
    RowFilter,
    day_column_name,
    everything,
    build_scope_metrics,
    null_safe_anti_join,
)
from tiffinhouse.storage.spec import TableSpec

log = logging.getLogger(__name__)

# Sequence numbers of the load that added a row and, for tombstones, the load that deleted it.
LOAD_SEQ = "load_seq"
TAKEN_SEQ = "taken_seq"
_METADATA_COLUMNS = {ERRORS_COLUMN: "string", LOAD_SEQ: "bigint", TAKEN_SEQ: "bigint"}

# The partitions of a load. `retired` has tombstones for the table, `released` for its quarantine.
ACCEPTED, HELD, RETIRED, RELEASED = STATES = ("accepted", "held", "retired", "released")

# A table is compacted when a reader would have to open more load directories than this.
MAX_FOLDERS = 32
# Up to this size, joining a batch with the whole table is cheaper than filtering the table first.
SMALL_TABLE_ROWS = 500_000
# Minimum batch-to-table size ratio at which a large batch justifies scanning all stored keys.
BULK_BATCH_RATIO = 0.1
# Rows per Parquet row group, which is how much a point lookup has to read.
ROW_GROUP_ROWS = 1 << 15

# Adaptively sized Bloom filters, with few false positives even when probing thousands of keys.
_BLOOM_COLUMN_OPTIONS = {"enabled": "true", "fpp": "0.00001", "candidates.number": "8"}
_BLOOM_GLOBAL_OPTIONS = {"adaptive.enabled": "true", "max.bytes": str(256 << 10)}


@dataclass(frozen=True)
class LoadMetadata:
    """A load's directory, row count per state partition, and control total deltas."""

    folder: str
    accepted: int
    held: int
    retired: int
    released: int
    sums: Mapping[str, str]

    @property
    def size(self) -> int:
        return self.accepted + self.held + self.retired + self.released


@dataclass(frozen=True)
class Snapshot:
    """A merged view of a range of a table's loads, ending at sequence number `seq`."""

    table: "Table"
    seq: int
    loads: tuple[LoadMetadata, ...]
    last_id: int = 0

    @property
    def spec(self) -> TableSpec:
        return self.table.spec

    @property
    def size(self) -> int:
        return sum(load.size for load in self.loads)

    @property
    def accepted_count(self) -> int:
        return sum(load.accepted - load.retired for load in self.loads)

    @property
    def held_count(self) -> int:
        return sum(load.held - load.released for load in self.loads)

    @property
    def only_inserts(self) -> bool:
        return not any(load.retired or load.released for load in self.loads)

    def control_sum(self, column: str) -> Decimal:
        """Return the control total of a `summed` column, using only the manifests."""
        return sum((Decimal(load.sums[column]) for load in self.loads), Decimal(0))

    def accepted(self, within: RowFilter = everything) -> DataFrame:
        """Return the table's valid rows."""
        return self.net([ACCEPTED], [RETIRED], within).drop(ERRORS_COLUMN, LOAD_SEQ)

    def held(self, within: RowFilter = everything) -> DataFrame:
        """Return the quarantined rows with their `problems` column."""
        return self.net([HELD], [RELEASED], within).drop(LOAD_SEQ)

    def rows(self, within: RowFilter = everything) -> DataFrame:
        """Return both accepted and quarantined rows, including `problems` and `load_seq`."""
        return self.net([ACCEPTED, HELD], [RETIRED, RELEASED], within)

    def signed(self) -> DataFrame:
        """Return accepted rows with `sign` 1 and retired rows with -1, so totals need no join."""
        added_df = self.scan([ACCEPTED])
        deleted_df = self.scan([RETIRED])
        return added_df.withColumn("sign", F.lit(1)).union(
            deleted_df.withColumn("sign", F.lit(-1))
        )

    def touched(self) -> DataFrame:
        """Return all rows these loads added or deleted, including update pre- and post-images."""
        return self.scan(STATES)

    def moved(self, column: str) -> DataFrame:
        """Return the (`id`, `column`) pairs inserted or deleted by any of these loads.

        Pairs that were inserted and later deleted are included, because an interrupted load may
        have processed them.
        """
        added_df = self.scan([ACCEPTED]).select("id", column, LOAD_SEQ)
        deleted_df = self.scan([RETIRED]).select("id", column, TAKEN_SEQ)
        counts_df = added_df.union(deleted_df).groupBy("id", column, LOAD_SEQ).count()
        return counts_df.where(F.col("count") == 1).select("id", column)

    def superseded(self) -> DataFrame:
        """Return the pre-images of the rows that these loads updated or deleted."""
        return self.scan([RETIRED, RELEASED])

    def since(self, seq: int) -> "Snapshot":
        """Return a snapshot of only the loads after sequence number `seq`."""
        return Snapshot(self.table, self.seq, self.table.loads_between(seq, self.seq))

    def scan(self, states: Sequence[str]) -> DataFrame:
        """Read the given state partitions of the loads without applying tombstones."""
        paths = [
            self.table.folder.path_of(f"{load.folder}/state={state}")
            for load in self.loads
            for state in states
            if getattr(load, state)
        ]
        spark = self.table.spark
        columns = self.table.stored_columns
        if not paths:
            null_exprs = (
                f"cast(null as {dtype}) as `{name}`" for name, dtype in columns.items()
            )
            return spark.sql(f"select {', '.join(null_exprs)} limit 0")
        return spark.read.schema(to_ddl(columns)).parquet(*paths)

    def net(
        self,
        added_states: Sequence[str],
        deleted_states: Sequence[str],
        within: RowFilter = everything,
    ) -> DataFrame:
        """Return the rows in `added_states` that have no tombstone in `deleted_states`.

        `within` filters both sides before the join, since Catalyst would not push down a
        semi-join. In a table with `newest_by`, it may reference only those columns, the key and
        the sort columns, or their derived date columns.
        """
        added_df = within(self.scan(added_states)).drop(TAKEN_SEQ, *self.table.days)
        if self.only_inserts:
            return added_df
        deleted_df = within(self.scan(deleted_states)).select(*self.spec.key, LOAD_SEQ)
        return null_safe_anti_join(
            added_df,
            deleted_df,
            sum(
                getattr(load, state) for load in self.loads for state in deleted_states
            ),
        )


class Table:
    """A stored table. It is created by its first load and supports one writer at a time.

    A batch must have one row per key and all declared columns except a generated `id`; `problems`
    is optional. Before each load is committed, `audit` is called with the load and the metrics of
    its surrogate keys (see `build_scope_metrics`). If it raises, the load is not committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        audit: Callable[[Snapshot, Mapping[str, Any]], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = Directory(spark, path)
        self.days = {
            day_column_name(name): name
            for name in spec.sorted_by
            if spec.columns[name] == TIMESTAMP_TYPE
        }
        self.stored_columns = {
            **spec.columns,
            **_METADATA_COLUMNS,
            **dict.fromkeys(self.days, "date"),
        }
        self._receipts = Journal(spark, self.folder.path_of("_receipts"))
        self._audit = audit

    def snapshot(self, seq: int | None = None) -> Snapshot:
        """Return the snapshot as of sequence number `seq`, or the latest one by default."""
        seq = self._receipts.last_number() if seq is None else seq
        if seq == 0:
            return Snapshot(self, 0, ())
        manifest = self._receipts.read(seq)
        return Snapshot(
            self,
            seq,
            tuple(LoadMetadata(**entry) for entry in manifest["live"]),
            manifest["last_id"],
        )

    def loads_between(self, after: int, end_seq: int) -> tuple[LoadMetadata, ...]:
        """Return the original loads in (`after`, `end_seq`], even if they were later compacted."""
        manifests = (self._receipts.read(seq) for seq in range(after + 1, end_seq + 1))
        return tuple(
            LoadMetadata(**m["live"][-1]) for m in manifests if not m["compaction"]
        )

    def upsert(self, batch_df: DataFrame) -> None:
        """Insert new keys and update existing ones. No keys are deleted."""
        before = self.snapshot()
        if not before.loads:
            return self._merge(before, None, batch_df)
        if before.size <= SMALL_TABLE_ROWS:
            return self._merge(before, before.rows(), batch_df)
        with temporary_path(self.spark, self.spec.name) as path:
            scope = Scope.store(self._offered(batch_df), self.spec.key, path)
            if scope.is_large and scope.size >= BULK_BATCH_RATIO * before.size:
                return self._merge_in_bulk(
                    before, scope.rows, everything, (INSERTED, UPDATED)
                )
            return self._merge(
                before, before.rows(scope.matching(*self.spec.key)), scope.rows
            )

    def replace(
        self,
        batch_df: DataFrame,
        within: RowFilter = everything,
        mostly_new: bool = False,
    ) -> None:
        """Replace the table's contents with the batch, writing only the changed rows.

        `within` selects the existing rows to replace; all others are unchanged. It must cover
        every key in the batch and reference only columns determined by the key. With `mostly_new`,
        the batch is materialized first so that rows with new keys can skip the join.
        """
        before = self.snapshot()
        if not before.loads:
            return self._merge(before, None, batch_df)
        actions = INSERTED, UPDATED, RETAINED
        if not mostly_new or before.size <= SMALL_TABLE_ROWS:
            return self._merge(before, before.rows(within), batch_df, actions)
        with temporary_path(self.spark, self.spec.name) as path:
            staged_df = materialize(self._offered(batch_df), path)
            return self._merge_in_bulk(before, staged_df, within, actions)

    def adopt(self, batch_df: DataFrame) -> None:
        """Seed an empty table, preserving each row's `id`. Later ids start above the maximum."""
        before = self.snapshot()
        if before.loads:
            raise ValueError(f"{self.spec.name} already has rows of its own")
        self._store(
            before, self._changes(None, self._conform(batch_df), (), before.seq + 1)
        )

    def compact(self, keep: int = 0) -> None:
        """Compact all but the `keep` oldest load directories into one, without changing data."""
        before = self.snapshot()
        skipped_loads = before.loads[:keep]
        to_compact = Snapshot(self, before.seq, before.loads[keep:])
        if len(to_compact.loads) < 2:
            return
        live_df = to_compact.net([ACCEPTED, HELD], [RETIRED, RELEASED])
        tombstones_df = to_compact.net([RETIRED, RELEASED], [ACCEPTED, HELD])
        compacted_df = live_df.withColumn("state", _load_partition("true")).unionByName(
            tombstones_df.withColumn("state", _load_partition("false"))
        )
        load, _ = self._write(compacted_df, before.seq + 1)
        self._publish(
            before.seq + 1, (*skipped_loads, load), before.last_id, compaction=True
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by compaction or by killed writers.

        They are safe to delete once no load is running and all downstream tables have caught up.
        """
        live_dirs = {load.folder for load in self.snapshot().loads}
        return [
            self.folder.path_of(name)
            for name in self.folder.names()
            if name not in live_dirs
        ]

    def _merge(
        self,
        before: Snapshot,
        existing_df: DataFrame | None,
        batch_df: DataFrame,
        actions: Sequence[str] = (INSERTED, UPDATED),
    ) -> None:
        changes_df = self._changes(
            existing_df, self._offered(batch_df), actions, before.seq + 1
        )
        self._store(before, self._with_ids(changes_df, before))

    def _merge_in_bulk(
        self,
        before: Snapshot,
        batch_df: DataFrame,
        within: RowFilter,
        actions: Sequence[str],
    ) -> None:
        """Use a Bloom filter to join only keys that may be on both sides; insert the rest."""
        key_cols, seq = self.spec.key, before.seq + 1
        keys_df = (
            within(before.scan([ACCEPTED, HELD]))
            .select(*key_cols)
            .union(batch_df.select(*key_cols))
        )
        with temporary_path(self.spark, self.spec.name) as path:
            bloom_df = materialize(build_duplicate_key_filter(keys_df, key_cols), path)
            existing_df = before.rows(
                within
                if RETAINED in actions
                else lambda df: filter_bloom_matches(df, bloom_df, key_cols)
            )
            merged_df = self._changes(
                existing_df,
                filter_bloom_matches(batch_df, bloom_df, key_cols),
                actions,
                seq,
            )
            inserted_df = self._changes(
                None, filter_bloom_misses(batch_df, bloom_df, key_cols), (), seq
            )
            self._store(
                before, self._with_ids(union_all([merged_df, inserted_df]), before)
            )

    def _offered(self, batch_df: DataFrame) -> DataFrame:
        """Conform the batch to the schema, with a null placeholder for a generated `id`."""
        id_placeholder = {"id": F.lit(None)} if self.spec.generates_id else {}
        return self._conform(batch_df.withColumns(id_placeholder))

    def _with_ids(self, rows: DataFrame, before: Snapshot) -> DataFrame:
        return (
            assign_missing_ids(rows, before.last_id) if self.spec.generates_id else rows
        )

    def _store(self, before: Snapshot, rows: DataFrame) -> None:
        seq = before.seq + 1
        load, metrics = self._write(rows, seq)
        if load.size == 0:
            return self.folder.discard(load.folder)
        if self._audit:
            with self.folder.discarding_on_error(load.folder):
                self._audit(Snapshot(self, seq, (load,)), metrics)
        last_id = max(before.last_id, int(metrics.get("greatest id") or 0))
        loads = (*before.loads, load)
        self._publish(seq, loads, last_id, compaction=False)
        log.info(
            "%s: wrote %s",
            self.spec.name,
            {state: getattr(load, state) for state in STATES},
        )
        if len(loads) > MAX_FOLDERS:
            self.compact(keep=_count_dirs_to_skip_compaction(loads))

    def _conform(self, batch_df: DataFrame) -> DataFrame:
        """Select and cast the batch's columns to match the declared schema, plus `problems`."""
        exprs = {name: f"`{name}`" for name in self.spec.columns}
        exprs[ERRORS_COLUMN] = (
            ERRORS_COLUMN if ERRORS_COLUMN in batch_df.columns else "''"
        )
        dtypes = self.stored_columns
        return batch_df.selectExpr(
            *(
                f"cast({expr} as {dtypes[name]}) as `{name}`"
                for name, expr in exprs.items()
            )
        )

    def _changes(
        self,
        existing_df: DataFrame | None,
        batch_df: DataFrame,
        actions: Sequence[str],
        seq: int,
    ) -> DataFrame:
        """Return the new rows and tombstones for keys whose merge action is in `actions`."""
        spec = self.spec
        load_seq = F.lit(seq).cast("bigint")
        if existing_df is None:
            return batch_df.withColumns(
                {LOAD_SEQ: load_seq, "state": _load_partition("true")}
            )
        existing_df = existing_df.select(*batch_df.columns, LOAD_SEQ)
        immutable_cols = ("id", *spec.fixed) if spec.generates_id else spec.fixed
        if spec.newest_by:
            # Only version columns are compared, so avoid reading or shuffling the stored payload.
            payload_cols = set(spec.columns) - {
                *spec.key,
                *spec.newest_by,
                *spec.sorted_by,
                *immutable_cols,
            }
            existing_df = existing_df.withColumns(
                {name: F.lit(None).cast(spec.columns[name]) for name in payload_cols}
            )
        diff_df = diff_rows(
            existing_df,
            batch_df,
            spec.key,
            newest_by=spec.newest_by,
            fixed=immutable_cols,
        )
        row_images = F.array(F.col("new").withField(LOAD_SEQ, load_seq), "old")
        exploded_df = diff_df.where(F.col("action").isin(*actions)).select(
            F.posexplode(row_images)
        )
        changes_df = exploded_df.where("col is not null").select("pos", "col.*")
        delete_seq = F.when(F.col("pos") == 1, load_seq)
        return changes_df.withColumns(
            {TAKEN_SEQ: delete_seq, "state": _load_partition("pos = 0")}
        ).drop("pos")

    def _write(self, rows: DataFrame, seq: int) -> tuple[LoadMetadata, dict[str, Any]]:
        """Write a load in one job. Return its metadata and the `build_scope_metrics` of its ids."""
        id_cols = [link.surrogate for link in self.spec.links]
        if self.spec.generates_id:
            id_cols.append("id")
        metric_exprs = {
            state: F.expr(f"count_if(state = '{state}')") for state in STATES
        }
        metric_exprs |= build_scope_metrics(id_cols)
        sign = f"decode(state, '{ACCEPTED}', 1, '{RETIRED}', -1)"
        for column in self.spec.summed:
            metric_exprs[f"sum {column}"] = F.expr(
                f"string(zeroifnull(sum({sign} * `{column}`)))"
            )
        rows = rows.withColumns(
            {
                date_col: F.col(ts_col).cast("date")
                for date_col, ts_col in self.days.items()
            }
        )
        observation = Observation()
        dir_name = self.folder.new_name(f"load-{seq:010d}")
        with self.folder.discarding_on_error(dir_name):
            (
                rows.observe(
                    observation,
                    *(expr.alias(name) for name, expr in metric_exprs.items()),
                )
                .sortWithinPartitions("state", *(self.spec.sorted_by or self.spec.key))
                .write.options(**PARQUET_OPTIONS, **self._file_options())
                .partitionBy("state")
                .parquet(self.folder.path_of(dir_name))
            )
        metrics = observation.get
        sums = {column: metrics.pop(f"sum {column}") for column in self.spec.summed}
        return (
            LoadMetadata(dir_name, *(metrics.pop(state) for state in STATES), sums),
            metrics,
        )

    def _file_options(self) -> dict[str, str]:
        """Return Parquet options that let key lookups skip non-matching row groups."""
        lookup_cols = (self.spec.key[0], *self.spec.looked_up_by)
        column_options = {
            f"{k}#{name}": v
            for name in lookup_cols
            for k, v in _BLOOM_COLUMN_OPTIONS.items()
        }
        bloom_options = {
            f"parquet.bloom.filter.{k}": v
            for k, v in (_BLOOM_GLOBAL_OPTIONS | column_options).items()
        }
        return {"parquet.block.row.count.limit": str(ROW_GROUP_ROWS), **bloom_options}

    def _publish(
        self, seq: int, loads: Sequence[LoadMetadata], last_id: int, compaction: bool
    ) -> None:
        live_loads = [asdict(load) for load in loads]
        self._receipts.write(
            seq, {"live": live_loads, "last_id": last_id, "compaction": compaction}
        )


def _load_partition(is_added: str) -> Column:
    """Build the expression that assigns a row to its `state` partition."""
    added_state = f"if({IS_VALID}, '{ACCEPTED}', '{HELD}')"
    deleted_state = f"if({IS_VALID}, '{RETIRED}', '{RELEASED}')"
    return F.expr(f"if({is_added}, {added_state}, {deleted_state})")


def _count_dirs_to_skip_compaction(loads: Sequence[LoadMetadata]) -> int:
    """Count the oldest loads not worth rewriting: each is larger than all later ones combined."""
    for index, load in enumerate(loads[: MAX_FOLDERS // 2]):
        if load.size <= sum(later_load.size for later_load in loads[index + 1 :]):
            return index
    return MAX_FOLDERS // 2
