"""Filtering, deduplication and train/test splitting of labelled samples."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from smeltery.functions.names import column, unique_column_name

_SPLIT_RESOLUTION = 1_000_000


def all_finite(features: Sequence[str]) -> Column:
    """True if no feature is null, NaN or infinite, else false. Spark sorts NaN above infinity."""
    conditions = [
        F.abs(column(name).cast("double")) < float("inf") for name in features
    ]
    return coalesce(reduce(and_, conditions), lit(False))


@dataclass(frozen=True)
class Task:
    """A classification task: predict an integer or string `label` column from numeric `features`.

    `copies` names an optional weight column with the number of identical samples a row represents.
    """

    features: Sequence[str]
    label: str
    copies: str | None = None

    @property
    def weight(self) -> Column:
        return column(self.copies) if self.copies else lit(1)

    def usable(self, samples: DataFrame) -> DataFrame:
        """Return the valid samples: those with a non-null label and finite features."""
        return samples.filter(
            column(self.label).isNotNull() & all_finite(self.features)
        )

    def condense(
        self, samples: DataFrame, *extra_keys: Column
    ) -> tuple[Self, DataFrame]:
        """Deduplicate valid samples into weighted rows, and return the updated task and the rows.

        Measurements have limited precision, so larger tables shrink more. Models and metrics are
        unaffected by the deduplication. Samples that differ in `extra_keys` are not merged.
        """
        names = [*self.features, self.label]
        weight_col = unique_column_name("copies", names)
        grouped = self.usable(samples).groupBy(*map(column, names), *extra_keys)
        return replace(self, copies=weight_col), grouped.agg(
            F.sum(self.weight).alias(weight_col)
        )


@dataclass(frozen=True)
class Split:
    """A deterministic train/test split based on a seeded hash of the `identity` columns.

    A sample's assignment is independent of row order, file layout, cluster size and task retries,
    and stays the same as the table grows. No shuffle is needed.
    """

    identity: Sequence[str]
    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError("the test share must lie between 0 and 1")

    @property
    def is_test(self) -> Column:
        key_hash = xxhash64(lit(self.seed).cast("long"), *map(column, self.identity))
        return (
            pmod(key_hash, lit(_SPLIT_RESOLUTION)) < self.test_share * _SPLIT_RESOLUTION
        )

    @property
    def side(self) -> Column:
        return when(self.is_test, "test").otherwise("train")

    def apply(self, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the training and test sets."""
        return samples.filter(~self.is_test), samples.filter(self.is_test)
