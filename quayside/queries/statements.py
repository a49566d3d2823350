"""The queries' results stated a second time, in DuckDB's SQL, for tests to compare them with.

``sql/<query>.sql`` holds a query's statement for the default ``as_of``. In it, ``{{ name }}`` stands for
the subquery in ``sql/shared/<name>.sql``, or for another query's statement.
"""

import re
from importlib.resources import files

from quayside.queries import AS_OF

_SQL_DIR = files(__package__) / "sql"


def has_statement(query: str) -> bool:
    """Estimates and models have no statement, since more than one result is right."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def statement(name: str) -> str:
    """A complete statement over views that are named like the tables."""
    folder = _SQL_DIR if has_statement(name) else _SQL_DIR / "shared"
    return re.sub(
        r"\{\{ (\w+) \}\}",
        _expand_placeholder,
        (folder / f"{name}.sql").read_text(encoding="utf-8"),
    )


def _expand_placeholder(placeholder: re.Match) -> str:
    name = placeholder.group(1)
    return (
        f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
        if name == "as_of"
        else f"(\n{statement(name)})"
    )
