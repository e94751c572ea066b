"""Load the reference ``.sql`` files that define each job's expected result in DuckDB SQL.

The files are stored alongside the jobs. They are written independently of the Spark code, favoring
clarity over performance, and the tests compare the two. A file's first line may list the
statements it depends on::

    -- uses: stage_flights, stage_airports
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Return the complete SQL for a named statement, which runs against an extract's six tables."""
    return read_statement_file(_path(name))


def load_statement_over_files(name: str) -> str:
    """Like ``load_statement``, but query records from the line archives instead of raw tables."""
    return nest_statement(load_statement("raw_layer_from_files"), load_statement(name))


def nest_statement(outer_sql: str, inner_sql: str) -> str:
    """Replace each ``($statement)`` placeholder in ``outer_sql`` with an ``inner_sql`` subquery."""
    return outer_sql.replace("($statement)", f"({inner_sql})")


def read_statement_file(path: Path) -> str:
    """Read a SQL file and prepend its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_cte(sql_path: Path) -> None:
        sql = sql_path.read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(_path(dependency.strip()))
        ctes.setdefault(sql_path.stem, sql)

    add_cte(path)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {path.stem}"


def _path(name: str) -> Path:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path
