"""Discovery of named queries and their SQL statements."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "collection",
    "cleaning",
    "storage",
    "quality",
    "ratings",
    "text",
    "listings",
    "learning",
    "streams",
    "stages",
)

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def get_queries_by_name() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        import_module(f"{__package__}.{subject}.queries") for subject in SUBJECTS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_query_sql(query: Query) -> str | None:
    """Load a query's equivalent DuckDB SQL, or return ``None`` if it has no SQL file.

    ``{{name argument}}`` expands to the contents of ``shared_sql/name.sql``, with ``$1`` replaced by the argument.
    """
    sql_file = (
        resources.files(query.__module__.removesuffix(".queries"))
        / f"{query.__name__}.sql"
    )
    return (
        _expand_includes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match) -> str:
        template = (
            resources.files(__package__) / "shared_sql" / f"{match[1]}.sql"
        ).read_text(encoding="utf-8")
        return _expand_includes(template.replace("$1", match[2]))

    return _INCLUDE_PATTERN.sub(resolve_include, sql).strip()
