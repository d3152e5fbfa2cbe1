"""Prune large tables to the keys present in a batch."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_equal_null_safe
from tiffinhouse.operators.membership import (
    build_bloom_filter,
    filter_bloom_matches,
    bloom_semi_join,
    filter_bloom_misses,
)
from tiffinhouse.runtime.scratch import materialize_with_metrics

# Filters a table, evaluating each row independently. It may add columns.
RowFilter = Callable[[DataFrame], DataFrame]

# Up to this row count, a batch's keys are pushed down to the scan as an IN list.
LISTED_BATCH_ROWS = 4096
# At or above this row count, a batch may have too many keys to broadcast.
LARGE_BATCH_ROWS = 100_000
# Maximum number of date ranges in a scan predicate.
MAX_RANGES = 32

_SAFE_LITERAL_PATTERN = re.compile(rb"[\w .:-]*")


def everything(rows: DataFrame) -> DataFrame:
    return rows


def null_safe_anti_join(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Anti-join `rows` to `keys` with null-safe equality. `keys` has at most `key_count` rows.

    If there may be too many keys to broadcast, only rows that pass their Bloom filter are shuffled.
    """
    key_aliases = {name: f"_{name}" for name in keys.columns}

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(
            keys.withColumnsRenamed(key_aliases),
            all_equal_null_safe(key_aliases.items()),
            "left_anti",
        )

    if key_count < LARGE_BATCH_ROWS:
        return anti_join(rows)
    bloom = build_bloom_filter(keys, key_aliases)
    return filter_bloom_misses(rows, bloom, key_aliases).union(
        anti_join(filter_bloom_matches(rows, bloom, key_aliases))
    )


def day_column_name(time: str) -> str:
    """Return the name of the derived date column in a table sorted by the timestamp column `time`.

    Spark pushes date predicates down to Parquet, but not TIMESTAMP_NTZ predicates.
    """
    return f"_{time}_day"


def build_scope_metrics(columns: Sequence[str]) -> dict[str, Column]:
    """Build aggregates for `Scope.measured`: row count, and each column's min and max as text."""
    range_metrics = {
        f"{bound} {name}": F.expr(f"string({aggregate}({name}))")
        for name in columns
        for bound, aggregate in (("least", "min"), ("greatest", "max"))
    }
    return {"size": F.count("*"), **range_metrics}


@dataclass(frozen=True)
class Scope:
    """A materialized batch of `rows`, with its row count and min/max stats for selected columns."""

    rows: DataFrame
    measured: Mapping[str, Any]
    _days: dict[str, list[int]] = field(default_factory=dict, init=False)

    @classmethod
    def store(cls, rows: DataFrame, columns: Sequence[str], path: str) -> "Scope":
        return cls(*materialize_with_metrics(rows, build_scope_metrics(columns), path))

    @property
    def size(self) -> int:
        return self.measured["size"]

    @property
    def is_large(self) -> bool:
        return self.size >= LARGE_BATCH_ROWS

    def matching(self, *shared_keys: str, **mapped_keys: str) -> RowFilter:
        """Return a filter that keeps rows matching any batch row, using null-safe equality.

        `shared_keys` have the same name on both sides; `mapped_keys` maps table columns to batch
        columns. The full table is never shuffled. A small batch's keys are pushed down to the scan,
        which reads only matching row groups. For a larger batch, the scan is pruned by min/max
        ranges, and either the keys or their Bloom filter is broadcast. A timestamp key that the
        table is sorted by prunes the scan to the batch's dates, and never matches if null.
        """
        key_mapping = {**{name: name for name in shared_keys}, **mapped_keys}
        keys = self.rows.selectExpr(
            *(f"{column} as _{name}" for name, column in key_mapping.items())
        )
        key_aliases = {name: f"_{name}" for name in key_mapping}

        def filter_table(table: DataFrame) -> DataFrame:
            for name, column in key_mapping.items():
                if day_column_name(name) in table.columns:
                    table = table.where(self.during(name, column, days=1))
            if self.size <= LISTED_BATCH_ROWS:
                table = self._with_listed_values(table, key_mapping)
                if len(key_mapping) == 1:
                    return table
            else:
                table = self._within_ranges(table, key_mapping)
            if self.is_large:
                table = bloom_semi_join(table, keys, key_aliases)
            return table.join(
                self._few(keys), all_equal_null_safe(key_aliases.items()), "left_semi"
            )

        return filter_table

    def during(self, time: str, start_column: str, days: int) -> Column:
        """Return a predicate for `time` within `days` days from any batch row's `start_column`.

        The predicate may match extra rows. The table must be sorted by `time`. The scan skips the
        widest gaps between ranges, so one backdated correction does not force a scan of all later
        data.
        """
        starts = self._days_in(start_column)
        if not starts:
            return F.lit(False)
        gaps = [
            (start + days, end)
            for start, end in zip(starts, starts[1:])
            if start + days < end
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        edges = sorted(
            [starts[0], *(day for gap in widest_gaps for day in gap), starts[-1] + days]
        )
        day_column = day_column_name(time)
        bounds = [f"date_from_unix_date({edge})" for edge in edges]
        date_ranges = zip(bounds[::2], bounds[1::2])
        return F.expr(
            " or ".join(
                f"{day_column} >= {lower} and {day_column} < {upper}"
                for lower, upper in date_ranges
            )
        )

    def _days_in(self, column: str) -> list[int]:
        """Return the column's distinct epoch days, sorted. The date range bounds their number."""
        if column not in self._days:
            days_df = self.rows.select(F.unix_date(F.to_date(column))).dropna()
            self._days[column] = sorted(
                {day for (day,) in self._few(days_df).collect()}
            )
        return self._days[column]

    def _few(self, values: DataFrame) -> DataFrame:
        """Deduplicate `values`, unless the batch is too small to justify a shuffle."""
        return values if self.size <= LISTED_BATCH_ROWS else values.distinct()

    def _within_ranges(
        self, table: DataFrame, key_mapping: Mapping[str, str]
    ) -> DataFrame:
        for name, column in key_mapping.items():
            min_value, max_value = (
                F.lit(self.measured[f"{bound} {column}"]).cast(
                    self.rows.schema[column].dataType
                )
                for bound in ("least", "greatest")
            )
            table = table.where(
                F.col(name).between(min_value, max_value) | F.col(name).isNull()
            )
        return table

    def _with_listed_values(
        self, table: DataFrame, key_mapping: Mapping[str, str]
    ) -> DataFrame:
        """Filter the table with IN lists of the batch's key values.

        The first column is matched exactly. Others are filtered only if the batch has no nulls in
        them. Nulls use a separate scan, since `OR ... IS NULL` disables Parquet's Bloom filters.
        """
        for index, (name, column) in enumerate(key_mapping.items()):
            values, data_type = (
                self._values[column],
                self.rows.schema[column].dataType.simpleString(),
            )
            literals = [
                _to_sql_literal(value, data_type) for value in sorted(values - {None})
            ]
            in_predicate = F.expr(
                f"`{name}` in ({', '.join(literals)})" if literals else "false"
            )
            if None not in values:
                table = table.where(in_predicate)
            elif index == 0:
                table = table.where(in_predicate).union(
                    table.where(F.col(name).isNull())
                )
        return table

    @cached_property
    def _values(self) -> dict[str, set[bytes | None]]:
        """A small batch's distinct values, as byte strings, for each column with min/max stats."""
        columns = [
            name for name in self.rows.columns if f"least {name}" in self.measured
        ]
        encoded_df = self.rows.selectExpr(
            *(f"binary(string(`{name}`))" for name in columns)
        )
        collected_rows = encoded_df.collect() if self.size else []
        return {
            name: {row[index] for row in collected_rows}
            for index, name in enumerate(columns)
        }


def _to_sql_literal(text: bytes, kind: str) -> str:
    """Return the simplest safe SQL literal, since thousands of nested calls slow down planning."""
    if not _SAFE_LITERAL_PATTERN.fullmatch(text):
        return f"cast(string(x'{text.hex()}') as {kind})"
    decoded = text.decode()
    return {"string": f"'{decoded}'", "bigint": f"{decoded}L"}.get(
        kind, f"'{decoded}'::{kind}"
    )
