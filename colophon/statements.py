"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

Each SQL file is named after its query and stored in the ``sql`` directory next to it. The SQL is
written for clarity rather than scale, and the tests validate the Spark job against it.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"


def has_sql(query: Callable) -> bool:
    return "." in query.__module__ and _sql_file(query).is_file()


def load_sql(query: Callable) -> str:
    """Load the query's reference SQL, prefixed with the shared definitions."""
    definitions = (files("colophon") / "definitions.sql").read_text(encoding="utf-8")
    return (
        f"{definitions}SELECT * FROM (\n{_sql_file(query).read_text(encoding='utf-8')})"
    )
