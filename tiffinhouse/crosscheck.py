"""Reference implementations of the jobs in DuckDB SQL, run against the source tables.

The statements live in `sql` directories next to the jobs, and the tests compare both results. A
`-- uses: a, b` directive includes other statements as common table expressions (CTEs). Adding a
suffix from `_SNAPSHOT_FILTERS`, as in `a_at_close`, evaluates `a` against a point-in-time snapshot
of the sources. Surrogate keys are omitted because their values are arbitrary.
"""

import re
from pathlib import Path

from tiffinhouse.model.periods import LAST_DAY, QUARTER_CLOSE
from tiffinhouse.sources.extracts import API_TABLES, DOCUMENT_TABLES

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_OUTBOX_CUTOFF_SQL = """
    id < all (select min(id) from bonus_outbox where event_ts >= '{}' having count(*) > 0)
"""

# SQL equivalents of `Sources.known_before`, `written_before` and `arrived_before`.
_SNAPSHOT_FILTERS = {
    "_at_close": {
        **dict.fromkeys(DOCUMENT_TABLES + API_TABLES, f"read_at < '{QUARTER_CLOSE}'"),
        "bonus_outbox": f"event_ts < '{QUARTER_CLOSE}'",
    },
    "_written_by_close": {
        **dict.fromkeys(DOCUMENT_TABLES, f"update_ts < '{QUARTER_CLOSE}'"),
        **dict.fromkeys(API_TABLES, f"read_at < '{QUARTER_CLOSE}'"),
        "bonus_outbox": _OUTBOX_CUTOFF_SQL.format(QUARTER_CLOSE),
    },
    "_before_last_day": {
        **dict.fromkeys(DOCUMENT_TABLES + API_TABLES, f"read_at < '{LAST_DAY}'"),
        "bonus_outbox": _OUTBOX_CUTOFF_SQL.format(LAST_DAY),
    },
}


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement with all its dependencies inlined."""
    return inline_dependencies(_text(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    return _build_cte_query(_resolve_dependencies(sql), _USES_DIRECTIVE.sub("", sql))


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for directive in _USES_DIRECTIVE.findall(sql):
        for name in directive.split(", "):
            statement = _text(name)
            dependencies |= _resolve_dependencies(statement) | {
                name: _USES_DIRECTIVE.sub("", statement)
            }
    return dependencies


def _text(name: str) -> str:
    for suffix, filters in _SNAPSHOT_FILTERS.items():
        if name.endswith(suffix):
            snapshot_ctes = {
                table: f"from {table} where {predicate}"
                for table, predicate in filters.items()
            }
            return _build_cte_query(
                snapshot_ctes, load_statement(name.removesuffix(suffix))
            )
    return find_sql_files()[name].read_text()


def _build_cte_query(ctes: dict[str, str], sql: str) -> str:
    clauses = [
        f"{name} as (\n{query}\n)" for name, query in {**ctes, "result": sql}.items()
    ]
    return "with " + ",\n".join(clauses) + "\nselect * from result"
