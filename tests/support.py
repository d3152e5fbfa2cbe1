"""Test helpers for building source rows and comparing results."""

import itertools
import json
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffinhouse.runtime.session import build_session
from tiffinhouse.sources.schemas import SOURCE_SCHEMAS, to_ddl
from tiffinhouse.storage.cursors import CursorStore
from tiffinhouse.storage.spec import TableSpec

NOON = "2023-01-10 12:00:00"
_sequence = itertools.count(1)


def start_spark() -> SparkSession:
    # Use a time zone with DST to verify that results don't depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Counts the rows that a block's tasks `read` and `shuffled`, and the `shuffled bytes`."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{next(_sequence)}"
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener_cls = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_cls(
        log_name, jvm.scala.Option.empty(), log_dir_uri, conf, hadoop_conf
    )
    metrics = Counter()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / log_name).read_text().split("\n")[:-1]:
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def parse_timestamp(value: str | None) -> datetime | None:
    return value and datetime.fromisoformat(value)


def make_document(key: str, updated: str | None = NOON, **fields) -> dict:
    """Build a document version with a higher `read_seq` than any previously built row."""
    read_metadata = {
        "read_seq": next(_sequence),
        "read_at": parse_timestamp(updated or NOON),
    }
    return {
        **read_metadata,
        "_id": key,
        "update_ts": parse_timestamp(updated),
        **fields,
    }


def user(key: str, updated: str = NOON, **fields) -> dict:
    return make_document(
        key, updated, **{"name": f"User {key}", "login": key, **fields}
    )


def restaurant(key: str, updated: str = NOON, **fields) -> dict:
    return make_document(key, updated, **{"name": f"Restaurant {key}", **fields})


def make_item(
    product_id: str | None, quantity: int | None, price, name: str | None = "Dish"
) -> dict:
    return {
        "id": product_id,
        "name": name,
        "price": price and Decimal(price),
        "quantity": quantity,
    }


def order(
    key, placed_at=NOON, status="CLOSED", items=(), place="r1", by="u1", updated=None
) -> dict:
    references = {"restaurant": {"id": place}, "user": {"id": by}}
    fields = {
        "date": parse_timestamp(placed_at),
        "final_status": status,
        "order_items": list(items),
        **references,
    }
    return make_document(key, updated or placed_at, **fields)


def make_transaction(order_key: str, **payments: tuple) -> dict:
    """Build a bonus transaction event from a (points spent, points earned) pair per product."""
    product_payments = [
        {"product_id": product_id, "bonus_payment": spent, "bonus_grant": earned}
        for product_id, (spent, earned) in payments.items()
    ]
    payload = json.dumps(
        {"user_id": 1, "order_id": order_key, "product_payments": product_payments}
    )
    event = {
        "event_ts": parse_timestamp(NOON),
        "event_type": "bonus_transaction",
        "event_value": payload,
    }
    return {"id": next(_sequence), **event}


def make_record(**fields) -> dict:
    return {
        "read_seq": next(_sequence),
        "read_at": parse_timestamp(NOON),
        "payload": json.dumps(fields),
    }


def courier(key: str, **fields) -> dict:
    return make_record(**{"_id": key, "name": f"Courier {key}", **fields})


def delivery(key: str, **fields) -> dict:
    defaults = {
        "order_id": "o1",
        "courier_id": "c1",
        "order_ts": NOON,
        "address": "1 High Street",
    }
    return make_record(
        **{
            "delivery_id": key,
            **defaults,
            "rate": 5,
            "sum": 1000,
            "tip_sum": 10,
            **fields,
        }
    )


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write every source table as a Parquet extract. Omitted tables are written empty."""
    for name, columns in SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_source(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def fail_before_cursor_commit(monkeypatch, spec: TableSpec) -> None:
    """Make the table's next load raise `InterruptedError` between data write and cursor commit."""
    original_save = CursorStore.save

    def fail_once(self, workflow, settings):
        if workflow == spec.name:
            monkeypatch.setattr(CursorStore, "save", original_save)
            raise InterruptedError
        original_save(self, workflow, settings)

    monkeypatch.setattr(CursorStore, "save", fail_once)


def create_df(spark: SparkSession, schema: str, values: list[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.sql(
                f"create view {name} as select * from '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality on the expected columns, ignoring row order. Only floats are rounded."""
    actual_rows = _to_row_counter(actual.select(expected.column_names))
    expected_rows = _to_row_counter(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nlacking: {missing}"


def _to_row_counter(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            f"{value:.12g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
