"""Declarative load specs. Building a spec performs no I/O and requires no Spark session."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from smeltery.catalog import SAVE_MODES, Namespace
from smeltery.errors import SpecError, WriteRejectedError
from smeltery.plans.steps import Conform, Custom, Step
from smeltery.sources.files import FileSource, TableSource
from smeltery.sources.workbooks import UploadSource
from smeltery.storage import StoragePath

Source = FileSource | TableSource | UploadSource
# A custom reader takes no arguments; a custom writer takes the DataFrame, catalog and schema.
Reader = Callable[[], DataFrame]
Writer = Callable[[DataFrame, str, str], object]


@dataclass(frozen=True, kw_only=True)
class _Target:
    mode: str = "errorifexists"
    format: str = "parquet"
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if str(self.mode).lower() not in SAVE_MODES:
            raise SpecError(
                f"unknown save mode {self.mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        if not isinstance(self.partition_by, list | tuple):
            raise SpecError("partition_by must be a list of column names")


@dataclass(frozen=True)
class TableTarget(_Target):
    """The catalog table `name`, or `name_layer` if a layer such as `bronze` is given."""

    name: str
    layer: str | None = None

    def __str__(self) -> str:
        return f"{self.name}_{self.layer}" if self.layer else self.name

    def write(self, rows: DataFrame, namespace: Namespace) -> bool:
        return namespace.save(
            rows, str(self), self.mode, self.format, self.partition_by
        )

    def read(self, namespace: Namespace) -> DataFrame:
        return namespace.read(str(self))


@dataclass(frozen=True)
class FolderTarget(_Target):
    """A folder of files outside the catalog."""

    path: str
    options: Mapping[str, object] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.path

    def write(self, rows: DataFrame, namespace: Namespace) -> bool:
        """Write to the folder, returning False if mode `ignore` skipped the write.

        An overwrite goes to a staging folder first. Once it completes, the old folder is moved
        aside and the staged one is swapped in.
        """
        folder = StoragePath(namespace.spark, self.path)
        mode, existed = self.mode.lower(), folder.exists()
        if existed and mode.startswith("error"):
            raise WriteRejectedError(f"cannot write {self.path}: it already exists")
        writer = rows.write.options(**self.options)
        save_kwargs = {
            "format": self.format,
            "partitionBy": list(self.partition_by) or None,
        }
        if existed and mode == "overwrite":
            with folder.parent.temporary_child("_next") as staging_dir:
                writer.save(str(staging_dir / "_rows"), **save_kwargs)
                folder.set_aside()
                (staging_dir / "_rows").move_to(folder)
        else:
            writer.save(self.path, mode=mode, **save_kwargs)
        return not (existed and mode == "ignore")

    def read(self, namespace: Namespace) -> DataFrame:
        return FileSource(self.path, self.format, self.options).read(namespace.spark)


@dataclass(frozen=True)
class Spec:
    """Read `source`, apply `steps` in order, conform to `schema` if given, and write to `target`.

    `expectations` maps names to SQL conditions that are evaluated and counted on the written rows.
    """

    source: Source | Reader
    target: TableTarget | FolderTarget | Writer
    steps: Sequence[Callable[[DataFrame], DataFrame]] = ()
    schema: str | StructType | None = None
    expectations: Mapping[str, str] = field(default_factory=dict)

    @property
    def all_steps(self) -> list[Step]:
        """All steps, with functions wrapped in `Custom` and `Conform` last if a schema is set."""
        steps = [
            step if isinstance(step, Step) else Custom(step) for step in self.steps
        ]
        return [*steps, Conform(self.schema)] if self.schema else steps
