"""Live connections to the bonus system (JDBC) and the order system (MongoDB).

Each requires its connector JAR on the classpath. Both read only the rows after a cursor, with
the predicate pushed down to the source database.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.sources.cursor_scans import INITIAL_CURSOR_ID, INITIAL_CURSOR_TS
from tiffinhouse.sources.documents import merge_schemas


@dataclass(frozen=True)
class RelationalDatabase:
    """A JDBC source, with a `url` and extra reader `options` such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self,
        spark: SparkSession,
        table: str,
        columns: Mapping[str, str],
        after_id: int = INITIAL_CURSOR_ID,
    ) -> DataFrame:
        """Read the rows of `table` with an id above `after_id`, using parallel connections.

        Pass the saved cursor as `after_id` so that the partitions split only the new id range.
        """
        bounds_query = f"select min(id) as lo, max(id) as hi from {table} where id > {int(after_id)}"
        min_id, max_id = self._load(spark, query=bounds_query).first()
        partition_options = self.id_ranges(min_id, max_id)
        df = self._load(spark, dbtable=table, **partition_options).where(
            F.col("id") > after_id
        )
        return df.select(
            [
                F.col(name).cast(data_type).alias(name)
                for name, data_type in columns.items()
            ]
        )

    def id_ranges(self, min_id: int | None, max_id: int | None) -> dict[str, str]:
        """Return JDBC options that partition the read by id, or no options if there are no ids."""
        if min_id is None:
            return {}
        return {
            "partitionColumn": "id",
            "lowerBound": str(min_id),
            "upperBound": str(max_id + 1),
            "numPartitions": str(self.connections),
        }

    def _load(self, spark: SparkSession, **options: str) -> DataFrame:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return (
            spark.read.format("jdbc")
            .options(**{**defaults, **self.options, **options})
            .load()
        )


@dataclass(frozen=True)
class DocumentDatabase:
    """A MongoDB source, with a `uri`, a `database` and extra `options` such as `sampleSize`."""

    uri: str = field(repr=False)
    database: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        collection: str,
        fields: Mapping[str, str],
        after_ts: str = INITIAL_CURSOR_TS,
    ) -> DataFrame:
        """Read the documents updated after `after_ts`. ObjectIds are read as strings.

        The schema has the declared `fields` plus any others inferred from the connector's sample.
        """
        options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }
        reader = spark.read.format("mongodb").options(**self.options, **options)
        documents_df = reader.schema(merge_schemas(fields, reader.load().schema)).load()
        return documents_df.where(F.col("update_ts") > timestamp_literal(after_ts))


def as_read_log(documents_df: DataFrame) -> DataFrame:
    """Add the read log columns to a live collection, which has one version per `_id`.

    Documents are ordered only by `update_ts`, so none is treated as a late arrival and rereading
    an unchanged document is idempotent.
    """
    read_seq = F.lit(0).cast("bigint").alias("read_seq")
    return documents_df.select(read_seq, F.col("update_ts").alias("read_at"), "*")
