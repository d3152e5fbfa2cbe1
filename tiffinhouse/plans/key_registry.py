"""Registry that maps document keys to sequential surrogate ids in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.operators.surrogates import with_row_number
from tiffinhouse.storage.spec import TableSpec
from tiffinhouse.storage.table import Table

ORDER_NUMBERS = TableSpec(
    "staging",
    "order_numbers",
    {"object_id": "string", "id": "bigint", "load_no": "int"},
    key=("object_id",),
)


def register_keys(registry: Table, documents: DataFrame, load_no: int) -> None:
    """Assign surrogate ids to new `_id` values, continuing from the maximum existing id.

    Later versions, duplicate rows and reruns neither change an id nor consume a new one.
    """
    existing = registry.snapshot().accepted()
    max_id = existing.agg(F.max("id")).first()[0] or 0
    grouped = documents.groupBy(F.col("_id").alias("object_id"))
    first_seen = grouped.agg(F.min("read_seq").alias("seq"))
    new_keys = first_seen.join(existing, "object_id", "left_anti")
    numbered = with_row_number(new_keys, ["seq"], "id", first=max_id + 1)
    registry.upsert(numbered.withColumn("load_no", F.lit(load_no)))
