"""Migrate a legacy warehouse from an export of its staging tables and cursors.

The export is a directory with a `<staging table>.parquet` for each exported table, plus
`load_cursors.parquet`, whose workflow keys are the table names. Existing ids are preserved because
other systems may reference them.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.model.tables import DELIVERY_STAGING_TABLES, STAGING_TABLES
from tiffinhouse.operators.constraints import find_duplicate_keys, raise_on_violations
from tiffinhouse.operators.joins import union_all
from tiffinhouse.operators.versions import latest
from tiffinhouse.runtime.files import Directory
from tiffinhouse.sources.cursor_scans import RECORDS_READ_KEY
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import to_ddl
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN, TableSpec
from tiffinhouse.storage.warehouse import Warehouse

# Exports do not record when a row was read. Leaving it null makes any later read count as newer.
_NON_EXPORTED_COLUMNS = ("read_seq", INVALID_ROW_ID_COLUMN)


def import_staging_export(warehouse: Warehouse, export_dir: str) -> list[TableSpec]:
    """Load an export into the empty staging tables and return the specs of all exported tables.

    Raises `ConstraintViolation` without writing anything if any id or key is null or duplicated.
    Populated tables and existing cursors are left unchanged, so an interrupted import can be rerun.
    """
    directory = Directory(warehouse.spark, export_dir)
    exported_tables = {
        spec: _read(directory, spec)
        for spec in STAGING_TABLES
        if directory.has(f"{spec.name}.parquet")
    }
    if not exported_tables:
        raise FileNotFoundError(f"there is no staging table in {export_dir}")
    raise_on_violations(
        "the warehouse",
        union_all(_find_key_violations(*item) for item in exported_tables.items()),
    )

    cursors_df = Sources.in_folder(warehouse.spark, export_dir)["load_cursors"]
    table_cursors_df = cursors_df.where(
        F.col("workflow_key").isin([spec.name for spec in exported_tables])
    )
    cursors = dict(
        latest(table_cursors_df, ["workflow_key"], ["id"]).drop("id").collect()
    )
    for spec, df in exported_tables.items():
        table = warehouse.table(spec)
        cursor = json.loads(cursors.get(spec.name, "{}"))
        if not table.snapshot().loads:
            table.adopt(
                df.withColumns(dict.fromkeys(_NON_EXPORTED_COLUMNS, F.lit(None)))
            )
        if spec in DELIVERY_STAGING_TABLES:
            cursor.setdefault(RECORDS_READ_KEY, table.snapshot().accepted_count)
        if cursor and not warehouse.cursors.get(spec.name):
            warehouse.cursors.save(spec.name, cursor)
    return list(exported_tables)


def _read(directory: Directory, spec: TableSpec) -> DataFrame:
    columns = {
        name: dtype
        for name, dtype in spec.columns.items()
        if name not in _NON_EXPORTED_COLUMNS
    }
    return directory.spark.read.schema(to_ddl(columns)).parquet(
        directory.path_of(f"{spec.name}.parquet")
    )


def _find_key_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    violations = {}
    for column in {"id", *spec.public_key}:
        violations[f"missing {column}"] = df.where(~all_not_null(column))
        violations[f"repeated {column}"] = find_duplicate_keys(df, column)
    return union_all(
        invalid_df.select(F.lit(f"{rule} in {spec.name}").alias("problem"))
        for rule, invalid_df in violations.items()
    )
