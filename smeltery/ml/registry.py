"""A model registry that stores numbered versions of each named model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from smeltery.catalog import Namespace
from smeltery.errors import ModelError
from smeltery.functions.names import column
from smeltery.journal import Journal
from smeltery.ml.classifier import Classifier
from smeltery.operators.reports import aggregate_to_rows

_EXAMPLE_ROWS = 5
_VERSION_SCHEMA = """
    model_name string, model_version int, registered_at timestamp, run_id string,
    signature struct<
        inputs: array<struct<name: string, type: string>>,
        outputs: array<struct<name: string, type: string>>
    >,
    input_example array<map<string, double>>, metrics map<string, double>, tags map<string, string>
"""


@dataclass(frozen=True)
class ModelVersion:
    number: int
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Apply `Classifier.score` and add `model_version`. Raises on a signature mismatch."""
        return self.classifier.score(df).withColumn("model_version", lit(self.number))


@dataclass(frozen=True)
class RegisteredModel:
    """A model registered as `catalog.schema.name`, with immutable, atomically written versions."""

    namespace: Namespace
    name: str

    @classmethod
    def named(cls, spark: SparkSession, qualified_name: str) -> RegisteredModel:
        match qualified_name.split("."):
            case [catalog, schema, name]:
                return cls(Namespace(spark, catalog, schema), name)
        raise ModelError(
            f"a model is named catalog.schema.model, not {qualified_name!r}"
        )

    def __str__(self) -> str:
        return f"{self.namespace.catalog}.{self.namespace.schema}.{self.name}"

    def register(
        self,
        classifier: Classifier,
        samples: DataFrame,
        run_id: str | None = None,
        metrics: Mapping[str, float | None] | None = None,
        tags: Mapping[str, str] | None = None,
    ) -> int:
        """Register a new version, with a signature and input example taken from `samples`."""
        input_df = classifier.task.usable(samples).select(
            *map(column, classifier.features)
        )
        output_df = classifier.score(input_df).drop(*input_df.columns)
        entry = {
            "model_name": str(self),
            "registered_at": datetime.now(UTC),
            "run_id": run_id,
            "signature": {
                "inputs": _describe_columns(input_df),
                "outputs": _describe_columns(output_df),
            },
            "input_example": [
                dict(zip(input_df.columns, map(float, row)))
                for row in input_df.take(_EXAMPLE_ROWS)
            ],
            "metrics": dict(metrics or {}),
            "tags": dict(tags or {}),
            "classifier": asdict(classifier),
        }
        return self._versions.add_next(
            lambda version: [{**entry, "model_version": version}]
        )

    def load(self, version: int | None = None) -> ModelVersion:
        """Load the given version, defaulting to the latest."""
        resolved_version = self._versions.last_number() if version is None else version
        entries = self._versions.get(resolved_version)
        if not entries:
            raise ModelError(
                f"{self} has no version {'yet' if version is None else version}"
            )
        return ModelVersion(resolved_version, Classifier(**entries[0]["classifier"]))

    def versions(self) -> DataFrame:
        """Return one row per version with its signature, example, metrics, tags and `is_latest`."""
        latest = self._versions.last_number()
        return self._versions.read().withColumn(
            "is_latest", col("model_version") == latest
        )

    def compare(self, samples: DataFrame, versions: Sequence[int]) -> DataFrame:
        """Compare versions in one pass over the samples valid for the first, which is the baseline.

        Returns one row per `model_version` with `scored_rows`, `accuracy` and, relative to the
        baseline, `changed_rows`, `fixed_rows` (newly correct) and `broken_rows` (newly incorrect).
        """
        models = {version: self.load(version).classifier for version in versions}
        task = models[versions[0]].task
        df = task.usable(samples)
        label = column(task.label)
        for version, model in models.items():
            df = model.score(df).withColumnRenamed("prediction", f"_version{version}")
        baseline = col(f"_version{versions[0]}")

        def build_metrics(version: int) -> dict[str, Column]:
            prediction = col(f"_version{version}")
            return {
                "model_version": lit(version),
                "scored_rows": count(prediction),
                "accuracy": avg((prediction == label).cast("int")),
                "changed_rows": count_if(prediction != baseline),
                "fixed_rows": count_if((prediction == label) & (baseline != label)),
                "broken_rows": count_if((prediction != label) & (baseline == label)),
            }

        return aggregate_to_rows(df, [build_metrics(version) for version in models])

    @property
    def _versions(self) -> Journal:
        versions_dir = (self.namespace.location / "model-versions").named_for(self.name)
        return Journal(versions_dir, _VERSION_SCHEMA)


def _describe_columns(df: DataFrame) -> list[dict[str, str]]:
    return [{"name": name, "type": dtype} for name, dtype in df.dtypes]
