"""Reference SQL definitions for the built-in queries.

Most queries have an adjacent ``.sql`` file with equivalent DuckDB SQL that is not optimized for scale.
Tests validate each query against it. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` as a single statement over the raw tables, with its dependencies inlined as CTEs."""
    sql_by_model: dict[str, str] = {}

    def load_model(model: str) -> None:
        if model not in sql_by_model:
            sql = sql_files()[model].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    load_model(dependency)
            sql_by_model[model] = sql

    load_model(name)
    ctes = ",\n".join(f"{model} as (\n{sql})" for model, sql in sql_by_model.items())
    return f"with {ctes}\nselect * from {name}"
