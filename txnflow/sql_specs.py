"""DuckDB reference queries used to validate the results of the Spark plans.

Each query is stored as `<name>.sql` next to the code it specifies, references tables by name and
assumes the UTC time zone. A `{{name}}` placeholder expands to another reference query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names(*more_folders: Path) -> set[str]:
    """Return the names of all reference queries in the library and in `more_folders`."""
    return set(_find_sql_files(more_folders))


def load(name: str, *more_folders: Path) -> str:
    """Load the named query, recursively expanding its placeholders into subqueries."""
    sql = _find_sql_files(more_folders)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load(match[1], *more_folders)})", sql
    )


@cache
def _find_sql_files(more_folders: tuple[Path, ...]) -> dict[str, Path]:
    folders = Path(__file__).parent, *more_folders
    return {file.stem: file for folder in folders for file in folder.rglob("*.sql")}
