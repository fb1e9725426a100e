"""Build identifiers and literals that are safe to use in expressions and SQL statements."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(*path: str) -> Column:
    """Reference a column by its literal name, or a nested field if given several names."""
    return col(".".join(map(quote, path)))


def sql_string_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with `existing_names`, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
