"""Named data quality rules that count violations without dropping rows."""

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if, expr


class ExpectationCount(NamedTuple):
    expectation: str
    passed_rows: int
    failed_rows: int


class RowCounter:
    """Counts total rows and rows matching each named condition, using a Spark `Observation`.

    Run an action on the `rows` attribute, then read the counts without an extra pass over the
    data. Spark counts each final-stage task once regardless of retries, so the counts are exact
    as long as there is no shuffle between the counter and the action.
    """

    def __init__(
        self, rows: DataFrame, conditions: Mapping[str, str | Column] | None = None
    ):
        self._conditions = conditions or {}
        self._observation = Observation()
        self._unobserved = rows
        self.rows = rows.observe(
            self._observation, *_count_expressions(self._conditions)
        )

    @property
    def total(self) -> int:
        return self._values["total"]

    @property
    def counts(self) -> list[ExpectationCount]:
        """Pass and fail counts per condition. A false or null result counts as a failure."""
        return _counts(self._conditions, self._values)

    @cached_property
    def _values(self) -> Mapping[str, int]:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        # No metrics are collected if Spark optimizes the observed rows out of the query plan.
        return metrics or _compute_counts(self._unobserved, self._conditions)


def count_expectations(
    rows: DataFrame, conditions: Mapping[str, str | Column]
) -> list[ExpectationCount]:
    """Compute the same counts as `RowCounter` in a separate pass over the data."""
    return _counts(conditions, _compute_counts(rows, conditions))


def _compute_counts(
    rows: DataFrame, conditions: Mapping[str, str | Column]
) -> dict[str, int]:
    return rows.agg(*_count_expressions(conditions)).first().asDict()


def _count_expressions(conditions: Mapping[str, str | Column]) -> list[Column]:
    passed_counts = [
        count_if(expr(rule) if isinstance(rule, str) else rule).alias(f"passed{i}")
        for i, rule in enumerate(conditions.values())
    ]
    return [count("*").alias("total"), *passed_counts]


def _counts(
    conditions: Mapping[str, object], metrics: Mapping[str, int]
) -> list[ExpectationCount]:
    return [
        ExpectationCount(
            name, metrics[f"passed{i}"], metrics["total"] - metrics[f"passed{i}"]
        )
        for i, name in enumerate(conditions)
    ]
