"""Multinomial logistic regression, trained with Spark ML and scored with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    when,
)
from pyspark.sql.types import NumericType

from smeltery.errors import ModelError
from smeltery.functions.names import column
from smeltery.ml.samples import Task, all_finite
from smeltery.storage import materialize, tidying

_MAX_CLASSES = 1_000


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for minimising `sum(log_loss) + sum(weights**2) / (2 * inverse_penalty)`.

    Features are not scaled and intercepts are not penalised. L-BFGS stops once the gradient is
    within `tolerance` of zero. The solver uses no randomness, so `random_state` is only logged.
    """

    inverse_penalty: float = 1.0
    max_iter: int = 100
    tolerance: float = 1e-4
    random_state: int = 8888

    def parameters(self) -> dict[str, object]:
        """Return the parameters to log, omitting penalty and tolerance at their default values."""
        params = {
            "solver": "lbfgs",
            "max_iter": self.max_iter,
            "random_state": self.random_state,
        }
        for name in ("inverse_penalty", "tolerance"):
            if getattr(self, name) != getattr(FitSettings, name):
                params[name] = getattr(self, name)
        return params


@dataclass(frozen=True)
class Classifier:
    """A fitted model with one intercept and one list of feature weights per class."""

    features: Sequence[str]
    label: str
    label_type: str
    classes: Sequence[int | str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]
    train_rows: int

    @classmethod
    @tidying()
    def fit(
        cls, samples: DataFrame, task: Task, settings: FitSettings | None = None
    ) -> Classifier:
        """Fit on all valid samples. Each iteration is one pass over the deduplicated rows."""
        settings = settings or FitSettings()
        label = column(task.label)
        _check_features(samples, task.features)
        if not task.copies:
            task, deduplicated_df = task.condense(samples)
            samples = materialize(deduplicated_df, "samples")
        class_counts = _count_samples_by_class(samples, task)
        classes = sorted(class_counts)
        num_samples = sum(class_counts.values())

        intercepts = [0.0]
        weights = [[0.0] * len(task.features)]
        if len(classes) > 1:
            feature_array = array(
                *[column(name).cast("double") for name in task.features]
            )
            train_df = task.usable(samples).select(
                array_to_vector(feature_array).alias("features"),
                (array_position(lit(classes), label) - 1.0).alias("label"),
                task.weight.alias("weight"),
            )
            # Spark ML minimises the mean loss, so the penalty is divided by the number of samples.
            model = LogisticRegression(
                family="multinomial",
                standardization=False,
                regParam=1 / (settings.inverse_penalty * num_samples),
                maxIter=settings.max_iter,
                tol=settings.tolerance,
                weightCol="weight",
            ).fit(train_df)
            intercepts = model.interceptVector.toArray().tolist()
            weights = model.coefficientMatrix.toArray().tolist()
        label_type = samples.select(label).dtypes[0][1]
        return cls(
            list(task.features),
            task.label,
            label_type,
            classes,
            intercepts,
            weights,
            num_samples,
        )

    @property
    def task(self) -> Task:
        return Task(self.features, self.label)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `scored` flag, plus `prediction` and `confidence`, which are null if not scored.

        A row is scored if all its features are finite. Also supports streaming DataFrames.
        """
        logits = col("_logits")
        max_logit = array_max(logits)
        return (
            self._with_logits(df)
            .withColumns(
                {
                    "scored": all_finite(self.features),
                    "prediction": self._prediction(logits),
                    "confidence": self._probability(max_logit, logits),
                }
            )
            .drop("_logits")
        )

    def assess(self, samples: DataFrame, weight_col: str | None = None) -> DataFrame:
        """Return `label`, `prediction`, `log_loss` and the weight `copies` for each valid sample.

        The loss is infinite for a class not seen during training.
        """
        logits = col("_logits")
        label = column(self.label)
        max_logit = array_max(logits)
        label_logit = get(
            logits, array_position(lit(list(self.classes)), label).cast("int") - 1
        )
        loss = coalesce(
            max_logit - label_logit - log(self._probability(max_logit, logits)),
            lit(float("inf")),
        )
        task = Task(self.features, self.label, weight_col)
        return self._with_logits(task.usable(samples)).select(
            label.alias("label"),
            self._prediction(logits).alias("prediction"),
            loss.alias("log_loss"),
            task.weight.alias("copies"),
        )

    def terms(self) -> list[tuple[int | str, str, float]]:
        """Return (class, term, coefficient) tuples, where term is `intercept` or a feature name."""
        return [
            (label, term, coefficient)
            for label, intercept, weights in zip(
                self.classes, self.intercepts, self.weights
            )
            for term, coefficient in [
                ("intercept", intercept),
                *zip(self.features, weights),
            ]
        ]

    def objective(self, samples: DataFrame, inverse_penalty: float = 1.0) -> float:
        """Compute the training objective (total log loss plus L2 penalty) for this model."""
        squared_norm = sum(weight**2 for weights in self.weights for weight in weights)
        loss = self.assess(samples).agg(F.sum("log_loss")).first()[0] or 0.0
        return loss + squared_norm / (2 * inverse_penalty)

    def _with_logits(self, df: DataFrame) -> DataFrame:
        _check_features(df, self.features)
        values = [column(name).cast("double") for name in self.features]
        logits = [
            sum(
                (value * weight for value, weight in zip(values, weights)),
                lit(intercept),
            )
            for intercept, weights in zip(self.intercepts, self.weights)
        ]
        return df.withColumn("_logits", when(all_finite(self.features), array(*logits)))

    def _prediction(self, logits: Column) -> Column:
        position = array_position(logits, array_max(logits)).cast("int")
        return get(lit(list(self.classes)), position - 1).cast(self.label_type)

    def _probability(self, logit: Column, logits: Column) -> Column:
        return 1 / sum(exp(logits[i] - logit) for i in range(len(self.classes)))


def _count_samples_by_class(samples: DataFrame, task: Task) -> dict[int | str, int]:
    counts_df = task.usable(samples).groupBy(column(task.label)).agg(F.sum(task.weight))
    class_counts = dict(counts_df.take(_MAX_CLASSES + 1))
    if not class_counts:
        raise ModelError("no sample has a label and finite features")
    if len(class_counts) > _MAX_CLASSES:
        raise ModelError(f"{task.label} has more than {_MAX_CLASSES} classes")
    return class_counts


def _check_features(df: DataFrame, features: Sequence[str]) -> None:
    types = {field.name.lower(): field.dataType for field in df.schema}
    if invalid := [
        name
        for name in features
        if not isinstance(types.get(name.lower()), NumericType)
    ]:
        invalid_names = ", ".join(invalid)
        raise ModelError(
            f"the model needs numeric columns that the input lacks: {invalid_names}"
        )
