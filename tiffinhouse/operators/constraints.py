"""Not-null, check, unique and foreign key constraints, none of which Parquet enforces.

Row validation does not filter. It records failed rules in the `problems` column, which is an empty
string for valid rows, so a single pass can route each row to its table or to quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_not_null
from tiffinhouse.operators.joins import lookup_join, union_all

ERRORS_COLUMN = "problems"
IS_VALID = f"{ERRORS_COLUMN} = ''"
_ERROR_SEPARATOR = "; "


class ConstraintViolation(Exception):
    """Raised when an entire load is rejected. `broken` maps each rule to its failing row count."""

    def __init__(self, table: str, violation_counts: Mapping[str, int]):
        self.table = table
        self.broken = dict(sorted(violation_counts.items()))
        details = ", ".join(
            f"{rule} ({count} rows)" for rule, count in self.broken.items()
        )
        super().__init__(f"{table} was left unchanged: {details}")


def not_null_rules(*columns: str) -> dict[str, str]:
    """Build `validate_rows` rules that require each column to be non-null."""
    return {f"missing {name}": f"`{name}` is not null" for name in columns}


def validate_rows(
    rows: DataFrame, rules: Mapping[str, str], only_if: str = "true"
) -> DataFrame:
    """Append to `problems` the name of each rule whose SQL condition is false. Null results pass.

    Rows that do not match `only_if` are exempt, which avoids reporting the same error repeatedly.
    """
    error_exprs = [
        f"if(({only_if}) and not ({condition}), '{name}', null)"
        for name, condition in rules.items()
    ]
    if ERRORS_COLUMN in rows.columns:
        error_exprs.insert(0, f"nullif({ERRORS_COLUMN}, '')")
    return rows.withColumn(
        ERRORS_COLUMN,
        F.expr(f"concat_ws('{_ERROR_SEPARATOR}', {', '.join(error_exprs)})"),
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.where(IS_VALID).drop(ERRORS_COLUMN)


def explode_errors(validated_df: DataFrame) -> DataFrame:
    """Explode invalid rows into one row per validation error, named in the `problem` column."""
    error = F.explode(F.split(ERRORS_COLUMN, _ERROR_SEPARATOR))
    return (
        validated_df.where(f"not {IS_VALID}")
        .withColumn("problem", error)
        .drop(ERRORS_COLUMN)
    )


def raise_on_violations(table: str, violations: DataFrame) -> None:
    """Raise `ConstraintViolation` with counts per `problem` if `violations` is not empty."""
    violation_counts = dict(violations.groupBy("problem").count().collect())
    if violation_counts:
        raise ConstraintViolation(table, violation_counts)


def find_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing nulls are ignored."""
    key_counts = (
        rows.where(all_not_null(*key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.where(F.col("row_count") > 1)


def orphans(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the rows whose foreign key `column` is null or has no match in `parent_column`."""
    return lookup_join(
        rows, parent.select(F.col(parent_column).alias(column)), column, how="left_anti"
    )


def orphaned_stretches(
    rows: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each bucket (`stretch`) of 64 integer keys that has `orphans`; null for null keys.

    Each key is one bit in its bucket's bitmap, so nearby ids are shuffled as a single row.
    """

    def to_bitmasks(table: DataFrame, key_column: str, mask_column: str) -> DataFrame:
        mask_sql = f"shiftleft(1L, int(zeroifnull(`{key_column}`) & 63))"
        return table.selectExpr(
            f"shiftright(`{key_column}`, 6) as stretch", f"{mask_sql} as {mask_column}"
        )

    parent_masks = to_bitmasks(
        parent.where(all_not_null(parent_column)), parent_column, "known"
    )
    buckets = union_all([to_bitmasks(rows, column, "used"), parent_masks]).groupBy(
        "stretch"
    )
    orphan_bits = F.expr("bit_or(used) & ~zeroifnull(bit_or(known)) as lacking")
    return buckets.agg(orphan_bits).where(F.col("lacking") != 0).select("stretch")
