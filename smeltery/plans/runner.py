"""Run a spec: read, transform, conform and write, in a single Spark plan where safe."""

import logging
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from smeltery.catalog import Namespace
from smeltery.errors import LoadWarning, SchemaError, SpecError
from smeltery.functions.schemas import parse_schema
from smeltery.operators.conform import overlong_conditions
from smeltery.operators.expectations import ExpectationCount, RowCounter
from smeltery.plans.spec import FolderTarget, Spec, TableTarget
from smeltery.plans.spec_files import SpecFolder
from smeltery.plans.steps import KeepLatest, Step
from smeltery.sources.files import FileSource
from smeltery.sources.workbooks import UploadSource
from smeltery.storage import StoragePath, materialize, tidying

_log = logging.getLogger(__name__)


class StepCount(NamedTuple):
    step_number: int
    step_name: str
    rows_in: int
    rows_out: int
    columns_out: int


@dataclass(frozen=True)
class LoadResult:
    """Load metrics. If mode `ignore` skips the load, there are none and `rows_written` is None."""

    namespace: Namespace
    target: TableTarget | FolderTarget
    rows_written: int | None = None
    expectations: Sequence[ExpectationCount] = ()
    steps: Sequence[StepCount] = ()

    def read(self) -> DataFrame:
        """Read the current contents of the target."""
        return self.target.read(self.namespace)


def run_named_spec(
    specs: SpecFolder, catalog: str, schema: str, spec_name: str
) -> LoadResult:
    """Run the spec `spec_name` from a configuration folder, writing to `catalog.schema`."""
    return run_spec(specs.spark, specs.load(spec_name), catalog, schema)


def run_spec(
    spark: SparkSession,
    spec: Spec,
    catalog: str,
    schema: str,
    count_steps: bool = False,
) -> LoadResult | Any:
    """Run a spec, writing to `catalog.schema`.

    Errors detectable without reading the data are raised before the target is modified. Rows,
    expectations and length violations are counted during the write. With `count_steps`, the result
    also includes row counts for each step, starting with the read. Each step before a shuffle
    requires an extra column-pruned scan.

    Temporary files are removed when the load ends. With a custom writer, its return value is
    passed through, so temporary files are kept and no metrics are collected.
    """
    if callable(spec.target):
        if spec.expectations or count_steps:
            raise SpecError(
                "only a built-in target can report expectations and step counts"
            )
        return spec.target(build_spec_dataframe(spark, spec), catalog, schema)
    return _load(Namespace(spark, catalog, schema), spec, count_steps)


@tidying()
def _load(namespace: Namespace, spec: Spec, count_steps: bool) -> LoadResult:
    spark, steps = namespace.spark, spec.all_steps
    if _overwrites_source(spark, spec):
        raise SpecError(f"overwriting {spec.target} would destroy files of the source")
    # Counters before a shuffle could double-count when tasks are recomputed after executor loss.
    last_shuffle = max(
        (n for n, step in enumerate(steps, 1) if not step.row_wise), default=0
    )
    stages, counters = _build_stages(
        spark, spec, tally_from=last_shuffle if count_steps else None
    )

    length_conditions = (
        overlong_conditions(parse_schema(spec.schema)) if spec.schema else {}
    )
    length_counter = RowCounter(stages[-1], length_conditions)
    try:
        quality_counter = (
            RowCounter(length_counter.rows, spec.expectations)
            if spec.expectations
            else None
        )
    except AnalysisException as error:
        raise SpecError(f"expectations: {error.getMessage()}") from error

    if not spec.target.write((quality_counter or length_counter).rows, namespace):
        _log.info("skipped %s, which already exists", spec.target)
        return LoadResult(namespace, spec.target)
    _log.info("wrote %d rows to %s", length_counter.total, spec.target)
    if violations := [
        f"{name} ({count})" for name, count, _ in length_counter.counts if count
    ]:
        message = f"over-long values were kept whole in {spec.target}: {', '.join(violations)}"
        warnings.warn(message, LoadWarning, stacklevel=2)
    step_counts = _build_step_counts(steps, stages, counters) if count_steps else ()
    expectations = quality_counter.counts if quality_counter else ()
    return LoadResult(
        namespace, spec.target, length_counter.total, expectations, step_counts
    )


def build_spec_dataframe(spark: SparkSession, spec: Spec) -> DataFrame:
    """Build a spec's output DataFrame for use in a larger plan, without writing to the target."""
    stages, _ = _build_stages(spark, spec, tally_from=None)
    return stages[-1]


def apply_step(df: DataFrame, step: Step, position: int) -> DataFrame:
    """Apply a step, wrapping analysis and schema errors in a `SpecError` that names the step."""
    try:
        return step(df)
    except AnalysisException as error:
        raise SpecError(
            f"step {position} ({step.name}): {error.getMessage()}"
        ) from error
    except SchemaError as error:
        raise SpecError(f"step {position} ({step.name}): {error}") from error


def _overwrites_source(spark: SparkSession, spec: Spec) -> bool:
    """Return whether writing to the target would overwrite source files.

    Spark rejects this for tables, but would clear a folder before reading it.
    """
    source = (
        spec.source.uploads if isinstance(spec.source, UploadSource) else spec.source
    )
    if not isinstance(source, FileSource) or not isinstance(spec.target, FolderTarget):
        return False
    folder = str(StoragePath(spark, spec.target.path)).split("/")
    pattern = str(StoragePath(spark, source.path)).split("/")
    return spec.target.mode.lower() == "overwrite" and all(
        map(fnmatchcase, folder, pattern)
    )


def _build_stages(
    spark: SparkSession, spec: Spec, tally_from: int | None
) -> tuple[list[DataFrame], dict[int, RowCounter]]:
    """Build DataFrames for the read (stage 0) and each step, with counters from `tally_from` on."""
    stages, counters = [], {}

    def add_stage(df: DataFrame) -> None:
        if tally_from is not None and len(stages) >= tally_from:
            counters[len(stages)] = counter = RowCounter(df)
            df = counter.rows
        stages.append(df)

    is_custom = callable(spec.source)
    add_stage(spec.source() if is_custom else spec.source.read(spark))
    rereadable = not is_custom and spec.source.rereadable
    for position, step in enumerate(spec.all_steps, start=1):
        df = stages[-1]
        # KeepLatest scans its input twice, so the input must be deterministic and cheap to read.
        if isinstance(step, KeepLatest) and not rereadable:
            df, rereadable = materialize(df, "step-input"), True
        add_stage(apply_step(df, step, position))
        rereadable = rereadable and step.repeatable
    return stages, counters


def _build_step_counts(
    steps: Sequence[Step], stages: Sequence[DataFrame], counters: dict[int, RowCounter]
) -> list[StepCount]:
    names = ["read", *(step.name for step in steps)]
    row_counts = [
        counters[n].total if n in counters else df.count()
        for n, df in enumerate(stages)
    ]
    return [
        StepCount(
            n + 1,
            name,
            row_counts[max(n - 1, 0)],
            row_counts[n],
            len(stages[n].columns),
        )
        for n, name in enumerate(names)
    ]
