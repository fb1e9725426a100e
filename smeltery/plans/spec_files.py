"""Load specs from `<name>.spec.yaml` files, each with an optional `<name>.schema.json` beside it.

The keys of a source, step or target map to the fields of its class. See the README for an example.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

import yaml
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from smeltery.documents import (
    as_mapping,
    build_from_config,
    validate_keys,
    substitute_variables,
    located,
)
from smeltery.errors import SpecError
from smeltery.functions.schemas import parse_schema
from smeltery.plans.spec import FolderTarget, Source, Spec, TableTarget
from smeltery.plans.steps import Filter, KeepLatest, KeepOne, Select, Step
from smeltery.sources.excel import ExcelFormat
from smeltery.sources.files import FileSource, TableSource
from smeltery.sources.workbooks import UploadSource
from smeltery.storage import StoragePath

_SPEC_SUFFIX = ".spec.yaml"
_SCHEMA_SUFFIX = ".schema.json"
_SPEC_KEYS = {"name", "source", "transform", "expectations", "target"}
# Step classes keyed by their `type` and `method` in a spec file.
_STEP_TYPES = {
    ("select", None): Select,
    ("filter", None): Filter,
    ("dedupe", "dropDuplicates"): KeepOne,
    ("dedupe", "rank"): KeepLatest,
}


@dataclass(frozen=True)
class SpecFolder:
    """A configuration folder on any file system that Spark can read.

    `variables` are substituted for `${name}` placeholders in sources and targets. `layer` is the
    default target table suffix for specs that do not set one.
    """

    spark: SparkSession
    path: str
    variables: Mapping[str, str] = field(default_factory=dict)
    layer: str | None = "bronze"

    def names(self) -> list[str]:
        files = StoragePath(self.spark, self.path).names()
        return [
            name.removesuffix(_SPEC_SUFFIX)
            for name in files
            if name.endswith(_SPEC_SUFFIX)
        ]

    def load(self, name: str) -> Spec:
        """Load and validate a spec without reading any source data."""
        file = StoragePath(self.spark, self.path) / f"{name}{_SPEC_SUFFIX}"
        if not file.exists():
            raise SpecError(f"there is no spec {file}")
        with located(file.name):
            config = yaml.safe_load(file.read_text())
            return parse_spec(config, self.schema(name), self.variables, self.layer)

    def schema(self, name: str) -> StructType | None:
        """Read a spec's schema file, or return None if it does not exist."""
        file = StoragePath(self.spark, self.path) / f"{name}{_SCHEMA_SUFFIX}"
        return read_schema_file(self.spark, str(file)) if file.exists() else None


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema from a JSON or DDL file."""
    file = StoragePath(spark, path)
    with located(file.name):
        return parse_schema(file.read_text())


def parse_spec(
    config: Mapping[str, Any],
    schema: str | StructType | None = None,
    variables: Mapping[str, str] | None = None,
    layer: str | None = None,
) -> Spec:
    """Build a spec from its parsed config, which may be nested under a single `spec` key."""
    settings = as_mapping(config)
    if settings.keys() == {"spec"}:
        settings = as_mapping(settings["spec"])
    validate_keys(settings, _SPEC_KEYS, required={"name", "source", "target"})
    with located("source"):
        source = _parse_source(
            substitute_variables(settings["source"], variables or {})
        )
    with located("transform"):
        steps = _parse_steps(settings.get("transform") or [])
    with located("target"):
        target = as_mapping(substitute_variables(settings["target"], variables or {}))
        if "path" in target:
            target = build_from_config(FolderTarget, target)
        else:
            target = build_from_config(
                TableTarget, {"name": str(settings["name"]), "layer": layer, **target}
            )
    return Spec(
        source, target, steps, schema, parse_expectations(settings.get("expectations"))
    )


def parse_expectations(config: object) -> dict[str, str]:
    """Return SQL conditions keyed by name, or an empty dict if the section is absent."""
    with located("expectations"):
        return {
            name: Filter(rule).condition
            for name, rule in as_mapping(config or {}).items()
        }


def _parse_source(config: object) -> Source:
    match list(as_mapping(config).items()):
        case [("file", settings)]:
            return build_from_config(FileSource, settings)
        case [("table", settings)]:
            return build_from_config(TableSource, settings)
        case [("uploads", {"format": file_format, "stored_in": stored_in, **settings})]:
            if file_format != ExcelFormat.name():
                raise SpecError(
                    f"uploads can be read as excel only, not as {file_format!r}"
                )
            return build_from_config(
                UploadSource, {**settings, "uploads": _parse_source(stored_in)}
            )
        case [("uploads", _)]:
            raise SpecError("uploads need the keys format and stored_in")
    raise SpecError(
        f"expected exactly one of file, table and uploads, found {list(config)}"
    )


def _parse_steps(step_configs: object) -> list[Step]:
    if not isinstance(step_configs, list):
        raise SpecError("expected a list of steps")
    steps = []
    for position, config in enumerate(step_configs, start=1):
        with located(f"step {position}"):
            settings = as_mapping(config)
            step_type, method = settings.pop("type", None), settings.pop("method", None)
            if step_type not in [known_type for known_type, _ in _STEP_TYPES]:
                raise SpecError(f"unknown type {step_type!r}")
            if (step_type, method) not in list(_STEP_TYPES):
                raise SpecError(f"unknown {step_type} method {method!r}")
            steps.append(build_from_config(_STEP_TYPES[step_type, method], settings))
    return steps
