"""Reference implementations of the reports in DuckDB SQL over the raw exports, used to test the Spark plans.

Each file contains one SELECT and is named after its result. An optional first line, `-- uses: a, b`,
declares its dependencies: the files whose results it reads as tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def load_report_sql(report: Callable) -> str | None:
    """Build a report's full query from the `sql` folder next to its module. Return None if it has no SQL file."""
    sql_path = Path(inspect.getfile(report)).with_name("sql") / f"{report.__name__}.sql"
    if not sql_path.exists():
        return None
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_selects(sql_path).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {sql_path.stem}"


def _resolve_selects(sql_path: Path) -> dict[str, str]:
    """Return a file's SELECT and its transitive dependencies, keyed by name in dependency order."""
    query = sql_path.read_text(encoding="utf-8")
    dependencies = {}
    if query.startswith(_USES_DIRECTIVE):
        for name in (
            query.splitlines()[0]
            .removeprefix(_USES_DIRECTIVE)
            .replace(",", " ")
            .split()
        ):
            sibling_path = sql_path.with_stem(name)
            dependencies |= _resolve_selects(
                sibling_path
                if sibling_path.exists()
                else _PLANS_DIR / sibling_path.name
            )
    return dependencies | {sql_path.stem: query}
