"""Training jobs that fit, evaluate, log and register models, and tune regularisation strength."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from smeltery.catalog import Namespace
from smeltery.functions.times import utc_midnight
from smeltery.ml.classifier import Classifier, FitSettings
from smeltery.ml.experiments import Experiment
from smeltery.ml.metrics import Scores, overall_scores
from smeltery.ml.registry import RegisteredModel
from smeltery.ml.samples import Split, Task
from smeltery.parallel import run_in_parallel
from smeltery.storage import materialize, tidying


class TrainingRun(NamedTuple):
    run_id: str
    model_version: int
    accuracy: float | None


@dataclass(frozen=True)
class TrainingJob:
    """Trains for `task`, logs each run in `experiment` and registers `catalog.schema.model`."""

    spark: SparkSession
    task: Task
    experiment: str
    catalog: str
    model: str
    schema: str = "default"
    settings: FitSettings = FitSettings()
    tags: Mapping[str, str] = field(default_factory=dict)
    # Each concurrent fit caches its training data, so this also limits memory usage.
    parallel_fits: int = 3

    @property
    def log(self) -> Experiment:
        return Experiment(
            Namespace(self.spark, self.catalog, self.schema), self.experiment
        )

    @property
    def registry(self) -> RegisteredModel:
        return RegisteredModel(
            Namespace(self.spark, self.catalog, self.schema), self.model
        )

    def run(self, train: DataFrame, test: DataFrame | None = None) -> TrainingRun:
        """Fit on `train` and evaluate on `test`, if given. A failed run registers no model."""
        return self._record(train, *self._fit(train, test), self.tags)

    def run_daily(
        self,
        samples: DataFrame,
        time_column: str,
        run_dates: Iterable[date],
        split: Split,
    ) -> list[TrainingRun]:
        """Train one model per run date on the samples from before that UTC day.

        Versions are registered in date order and tagged with their `run_date`.
        """
        dates = sorted(run_dates)
        splits = [
            split.apply(samples.filter(col(time_column) < utc_midnight(d)))
            for d in dates
        ]
        results = run_in_parallel(
            self.spark,
            lambda train_test: self._fit(*train_test),
            splits,
            self.parallel_fits,
        )
        return [
            self._record(
                train, *result, {**self.tags, "run_date": run_date.isoformat()}
            )
            for run_date, (train, _), result in zip(dates, splits, results)
        ]

    @tidying()
    def search_penalty(
        self,
        samples: DataFrame,
        candidates: Sequence[float],
        fold_key: Column,
        folds: int = 3,
    ) -> dict[float, Scores]:
        """Cross-validate each inverse penalty and log it as a run. No model is registered.

        A sample's fold is `fold_key` modulo `folds`, and it is scored by the model fitted with that
        fold held out. The samples are read and deduplicated once, then reused across trials.
        """
        task, deduplicated_df = self.task.condense(
            samples, pmod(fold_key, lit(folds)).alias("_fold")
        )
        deduplicated_df, fold = materialize(deduplicated_df, "folds"), col("_fold")

        def evaluate_fold(trial: tuple[float, int]) -> DataFrame:
            candidate, fold_index = trial
            settings = replace(self.settings, inverse_penalty=candidate)
            model = Classifier.fit(
                deduplicated_df.filter(fold != fold_index), task, settings
            )
            return model.assess(deduplicated_df.filter(fold == fold_index), task.copies)

        def score_candidate(candidate: float) -> Scores:
            fold_dfs = [
                predictions[candidate, fold_index] for fold_index in range(folds)
            ]
            return overall_scores(reduce(DataFrame.unionByName, fold_dfs))

        trials = list(product(candidates, range(folds)))
        predictions = dict(
            zip(
                trials,
                run_in_parallel(self.spark, evaluate_fold, trials, self.parallel_fits),
            )
        )
        results = dict(
            zip(candidates, run_in_parallel(self.spark, score_candidate, candidates))
        )
        for candidate, scores in results.items():
            params = {
                **self.settings.parameters(),
                "inverse_penalty": candidate,
                "folds": folds,
            }
            self.log.log_run(params, scores._asdict(), self.tags)
        return results

    def _fit(
        self, train: DataFrame, test: DataFrame | None
    ) -> tuple[Classifier, Scores]:
        classifier = Classifier.fit(train, self.task, self.settings)
        if test is None:
            return classifier, Scores(0, None, None)
        return classifier, overall_scores(classifier.assess(test))

    def _record(
        self,
        train: DataFrame,
        classifier: Classifier,
        scores: Scores,
        tags: Mapping[str, str],
    ) -> TrainingRun:
        metrics = {"accuracy": scores.accuracy}
        run_id = self.log.log_run(self.settings.parameters(), metrics, tags)
        row_counts = {
            "train_rows": classifier.train_rows,
            "test_rows": scores.scored_rows,
        }
        version = self.registry.register(
            classifier, train, run_id, {**metrics, **row_counts}, tags
        )
        return TrainingRun(run_id, version, scores.accuracy)


def select_best_penalty(results: Mapping[float, Scores]) -> float:
    """Return the inverse penalty with the lowest log loss. Ties favour stronger regularisation."""
    return min(results, key=lambda candidate: (results[candidate].log_loss, candidate))
