"""Declarative specifications for warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# Part of some tables' keys. It identifies quarantined rows without a usable key by their source
# location, and is null for all other rows.
INVALID_ROW_ID_COLUMN = "stray"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key, stored as both a surrogate key and a natural key.

    `surrogate` holds the parent's `id`. `key` holds the source system's natural key, which matches
    the parent's `parent_key` and lets an orphaned row be linked later.
    """

    surrogate: str
    key: str
    parent: "TableSpec"
    parent_key: str

    @property
    def missing(self) -> str:
        """The error message for a row whose parent was not found."""
        return f"not in {self.parent.name}"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The specification of a table with one row per `key`.

    Attributes:
        newest_by: Version columns. An upsert replaces a stored row only if the new row is greater
            in these columns. If empty, any changed row replaces the stored one.
        fixed: Immutable columns, which keep their first stored value.
        carried: Internal columns stored for the downstream table's load and hidden from readers.
        generates_id: Whether each new key is assigned a stable surrogate `id`.
        audited: Whether a load's primary and foreign keys are validated before it is published.
        optional: Columns that may be null in an accepted row.
        summed: Amount columns whose control totals are recorded with each load.
        sorted_by: The sort order within files, defaulting to the key. Sorting by time clusters the
            rows that are still likely to change.
        looked_up_by: Columns that later loads use for point lookups, besides the first key column.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    generates_id: bool = False
    links: tuple[ForeignKey, ...] = ()
    audited: bool = False
    optional: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()

    @property
    def public_key(self) -> tuple[str, ...]:
        """The primary key of accepted rows, which excludes `INVALID_ROW_ID_COLUMN`."""
        return tuple(name for name in self.key if name != INVALID_ROW_ID_COLUMN)
