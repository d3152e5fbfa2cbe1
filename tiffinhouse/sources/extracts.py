"""Access to the source tables for a run."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.runtime.session import configure_session
from tiffinhouse.sources.documents import infer_merged_schema
from tiffinhouse.sources.schemas import SOURCE_SCHEMAS, to_ddl

DOCUMENT_TABLES = ("order_docs", "restaurant_docs", "user_docs")
API_TABLES = ("courier_records", "delivery_records")


class Sources:
    """Source tables, opened lazily by name, as in `sources["order_docs"]`.

    `read(name, all_fields)` may return any DataFrame with the table's columns, such as one from a
    live connector. Undeclared columns are required only when `all_fields` is true.
    """

    def __init__(self, read: Callable[[str, bool], DataFrame]):
        self._read = read

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Create sources from Parquet extracts (files or directories) named `<table>.parquet`."""
        configure_session(spark)

        def read(name: str, all_fields: bool) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            schema = to_ddl(SOURCE_SCHEMAS[name])
            if all_fields and name in DOCUMENT_TABLES:
                schema = infer_merged_schema(spark, path, SOURCE_SCHEMAS[name])
            return spark.read.schema(schema).parquet(path)

        return cls(read)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, False)

    def whole(self, name: str) -> DataFrame:
        """Read a table including undeclared document fields, as staging requires."""
        return self._read(name, True)

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy with the given tables overridden."""
        return Sources(
            lambda n, all_fields: (
                tables[n] if n in tables else self._read(n, all_fields)
            )
        )

    def where(self, **conditions: Column | Callable[[], Column]) -> "Sources":
        """Return a copy with per-table filters, each a predicate or a callable that returns one."""

        def read(name: str, all_fields: bool) -> DataFrame:
            df = self._read(name, all_fields)
            condition = conditions.get(name)
            if condition is None:
                return df
            return df.where(condition if isinstance(condition, Column) else condition())

        return Sources(read)

    def known_before(self, cutoff: str | date) -> "Sources":
        """Filter to records read, and outbox events that occurred, before `cutoff`."""
        read_filters = {
            name: F.col("read_at") < timestamp_literal(cutoff)
            for name in DOCUMENT_TABLES + API_TABLES
        }
        return self.where(
            bonus_outbox=F.col("event_ts") < timestamp_literal(cutoff), **read_filters
        )

    def arrived_before(self, cutoff: str | date) -> "Sources":
        """Filter to the read log and outbox rows visible to incremental loads as of `cutoff`."""
        read_filters = {
            name: F.col("read_at") < timestamp_literal(cutoff)
            for name in DOCUMENT_TABLES + API_TABLES
        }
        return self.where(
            bonus_outbox=partial(self.in_outbox_before, cutoff), **read_filters
        )

    def written_before(self, cutoff: str | date) -> "Sources":
        """Filter to the rows incremental loads would see at `cutoff` with no late documents."""
        return self.where(
            **{
                name: F.col("update_ts") < timestamp_literal(cutoff)
                for name in DOCUMENT_TABLES
            },
            **{
                name: F.col("read_at") < timestamp_literal(cutoff)
                for name in API_TABLES
            },
            bonus_outbox=partial(self.in_outbox_before, cutoff),
        )

    def in_outbox_before(self, cutoff: str | date) -> Column:
        """Return a predicate for outbox rows preceding the first event at or after `cutoff`.

        The filter uses `id` because event times lag the outbox's write order.
        """
        later_events_df = self["bonus_outbox"].where(
            F.col("event_ts") >= timestamp_literal(cutoff)
        )
        (cutoff_id,) = later_events_df.agg(F.min("id")).first()
        return F.lit(True) if cutoff_id is None else F.col("id") < cutoff_id
