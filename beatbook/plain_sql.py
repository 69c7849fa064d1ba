"""Reference implementations of the jobs in DuckDB SQL, written for clarity rather than scale.

Each job's query is stored next to its code as ``sql/<job>.sql``. It references a data folder's tables by
name and may use the views in ``sources/sql``. The tests compare each job against its reference query.
"""

import functools
import re
from importlib.resources import files

# In dependency order: each view may reference those before it.
_VIEWS = ("reports", "latest_rows", "lines", "records", "updates")


def load_statements() -> dict[str, str]:
    """Load the available reference queries as self-contained SQL statements, keyed by job name."""
    return {
        name: with_views(query)
        for name, query in sorted(_read_sql_files().items())
        if name not in _VIEWS
    }


def with_views(query: str) -> str:
    """Prepend the views that a query depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read_sql_files()[name]})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


@functools.cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in files("beatbook").iterdir()
        if (package / "sql").is_dir()
        for file in (package / "sql").iterdir()
    }
