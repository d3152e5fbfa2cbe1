"""Change detection for upserting a batch into a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.functions.predicates import all_equal_null_safe

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "kept"


def diff_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    newest_by: Sequence[str] = (),
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Compare target and source rows with a null-safe join on `key`, which must be unique in both.

    Returns the structs `old` and `new`, null where that side has no row, and an `action`:
    `inserted` (source only), `kept` (target only), `updated` or `unchanged`.

    A source row updates a target row if any value differs or, given `newest_by`, only if it is
    greater in those columns. Columns in `fixed` are immutable and keep the target value, even null.
    """
    old_df = target_df.selectExpr(
        *(f"`{name}` as `_{name}`" for name in key), "struct(*) as old"
    )
    new_df = source_df.selectExpr(*key, "struct(*) as new")
    joined_df = old_df.join(
        new_df, all_equal_null_safe((f"_{name}", name) for name in key), "full_outer"
    )

    compare_columns = newest_by or [
        name for name in source_df.columns if name not in fixed
    ]
    old_fields, new_fields = (
        ", ".join(f"{side}.`{name}`" for name in compare_columns)
        for side in ("old", "new")
    )
    update_condition = (
        f"struct({new_fields}) {'>' if newest_by else '!='} struct({old_fields})"
    )
    action_sql = f"""case
        when old is null then '{INSERTED}'
        when new is null then '{RETAINED}'
        when {update_condition} then '{UPDATED}'
        else '{UNCHANGED}'
    end as action"""
    merged_row = F.col("new")
    for name in fixed:
        merged_row = merged_row.withField(
            name, F.expr(f"if(old is null, new.`{name}`, old.`{name}`)")
        )
    return joined_df.select(F.expr(action_sql), "old", merged_row.alias("new"))
