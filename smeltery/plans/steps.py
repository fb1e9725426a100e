"""Load steps. Each is a callable DataFrame transformation that validates its own settings.

Column names may be paths to nested fields, such as `parsed_records.Wind Speed`.
"""

import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from smeltery.errors import LoadWarning, SpecError
from smeltery.operators.conform import conform
from smeltery.operators.dedupe import keep_latest, deduplicate


class Step(ABC):
    """Base class for steps, with the metadata used by the runner.

    name        Display name used in reports.
    row_wise    Whether rows are processed independently, so it needs no shuffle and can stream.
    repeatable  Whether it is deterministic: the same input always produces the same output.
    """

    name = "step"
    row_wise = True
    repeatable = True

    @abstractmethod
    def __call__(self, rows: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Select(Step):
    """Select `columns` (all by default) in the given order, then apply `drop`, then `rename`.

    Selected columns must exist. Missing columns in `drop` are ignored.
    """

    columns: Sequence[str] = ()
    drop: Sequence[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    name = "select"

    def __post_init__(self) -> None:
        _validate_column_names("columns", self.columns, may_be_empty=True)
        _validate_column_names("drop", self.drop, may_be_empty=True)
        if not isinstance(self.rename, Mapping):
            raise SpecError("rename must map old names to new names")

    def __call__(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.columns or ["*"]).drop(*self.drop)
        for path in self.drop:
            parent_column, _, nested_field = path.partition(".")
            if nested_field and parent_column in rows.columns:
                rows = rows.withColumn(
                    parent_column, col(parent_column).dropFields(nested_field)
                )
        return rows.withColumnsRenamed(dict(self.rename))


@dataclass(frozen=True)
class Filter(Step):
    """Filter rows by a SQL condition, dropping those where it is false or null."""

    condition: str
    name = "filter"

    def __post_init__(self) -> None:
        if not isinstance(self.condition, str) or not self.condition.strip():
            raise SpecError("condition must be SQL text")

    def __call__(self, rows: DataFrame) -> DataFrame:
        # Validate with a projection, since a filter can resolve columns that earlier steps dropped.
        rows.selectExpr(self.condition)
        return rows.filter(self.condition)


@dataclass(frozen=True)
class KeepOne(Step):
    """Deduplicate on `columns`, keeping an arbitrary row per key."""

    columns: Sequence[str]
    name = "dedupe"
    row_wise = False
    repeatable = False

    def __post_init__(self) -> None:
        _validate_column_names("columns", self.columns)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return deduplicate(rows, self.columns)


@dataclass(frozen=True)
class KeepLatest(Step):
    """Deduplicate on `columns`, keeping rows with the highest `order` values, including ties."""

    columns: Sequence[str]
    order: Sequence[str] = ()
    name = "dedupe"
    row_wise = False

    def __post_init__(self) -> None:
        _validate_column_names("columns", self.columns)
        _validate_column_names("order", self.order)

    def __call__(self, rows: DataFrame) -> DataFrame:
        # Key columns are constant within each group, so they do not affect the ordering.
        order_columns = [name for name in self.order if name not in self.columns]
        if not order_columns:
            message = (
                "every order column is also a key column, so all rows tie and stay"
            )
            warnings.warn(message, LoadWarning, stacklevel=2)
        return keep_latest(rows, self.columns, order_columns or self.order)


@dataclass(frozen=True)
class Conform(Step):
    """Conform the DataFrame to exactly the columns in the declared schema."""

    schema: str | StructType
    name = "conform"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return conform(rows, self.schema)


@dataclass(frozen=True)
class Custom(Step):
    """A user's own transformation. A plain function in a list of steps is taken as one of these.

    Nothing is assumed about it. Declare it `row_wise` to allow it on streams, and `repeatable` to
    spare its rows from being stored before a later `KeepLatest`.
    """

    function: Callable[[DataFrame], DataFrame]
    name: str = "custom"
    row_wise: bool = False
    repeatable: bool = False

    def __post_init__(self) -> None:
        if not callable(self.function):
            raise SpecError(
                f"a step must be a function of a DataFrame, not {self.function!r}"
            )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.transform(self.function)


def _validate_column_names(
    setting: str, names: object, may_be_empty: bool = False
) -> None:
    if not isinstance(names, list | tuple) or not all(
        isinstance(name, str) for name in names
    ):
        raise SpecError(f"{setting} must be a list of column names")
    if not names and not may_be_empty:
        raise SpecError(f"{setting} must name at least one column")
