"""DuckDB reference SQL defining the expected result of each exact query, written independently of the Spark code.

Statements live in the ``sql`` directory next to the code they describe. ``$name`` expands to the statement ``name``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {identifier: statement(identifier) for identifier in template.get_identifiers()}
    )
