"""Helpers for using Spark SQL expressions with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def format_sql_literals(values: Iterable[str]) -> str:
    """Format the values as a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select``, aliasing each expression to its keyword."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def with_derived_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the original input columns."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns and block predicate pushdown for filters that reference them.

    Spark pushes a filter below a projection by inlining the projected expressions, so a parser
    would be re-evaluated for each predicate. Filters on a generator's output are not pushed down.
    """
    fields = ", ".join(
        f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
