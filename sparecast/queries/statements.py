"""Loader for the SQL files stored alongside the queries.

Each file contains one DuckDB SELECT over the input tables and assumes the default settings. A file can declare
dependencies on other files in its first line, for example `-- uses: planned_items, sales_metrics`.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Map each SQL file's stem to a self-contained statement with its dependencies inlined as CTEs."""
    files = [
        file
        for folder in (Path(__file__).parent, *extra_folders)
        for file in sorted(folder.rglob("*.sql"))
    ]
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name, sql_by_name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    first_line = sql_by_name[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep.strip(), sql_by_name)
        ),
        name,
    ]
