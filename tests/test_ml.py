from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from smeltery.errors import ModelError
from smeltery.jobs.classifiers import score_unlabelled
from smeltery.ml.classifier import Classifier, FitSettings
from smeltery.ml.metrics import Scores, class_metrics, overall_scores
from smeltery.ml.registry import ModelVersion, RegisteredModel
from smeltery.ml.samples import Split, Task
from smeltery.ml.training import TrainingJob, select_best_penalty
from smeltery.sources.files import FileSource
from smeltery.storage import get_shared_folder
from tests.exact_fit import ExactFit
from tests.support import assert_rows_equal, create_df, rows_of

TASK = Task(["x", "y z"], "kind")
SCHEMA = "id long, x double, `y z` double, kind string"
INVALID_ROWS = [
    (-1, None, 1.0, "a"),
    (-2, np.nan, 1.0, "a"),
    (-3, 1.0, -np.inf, "a"),
    (-4, 1.0, 1.0, None),
]


def generate_clustered_rows(labels, count=300):
    rng = np.random.default_rng(5)
    return [
        (
            n,
            rng.normal(3 * (n % len(labels))),
            rng.normal(500, 100),
            labels[n % len(labels)],
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def samples(spark):
    return create_df(spark, SCHEMA, *generate_clustered_rows("abc"), *INVALID_ROWS)


@pytest.fixture(scope="module")
def model(samples):
    return Classifier.fit(samples, TASK)


@pytest.fixture
def job(home):
    return TrainingJob(
        home.spark, TASK, "/team/trial one", home.catalog, "m", home.schema
    )


@pytest.mark.parametrize(
    ("kinds", "inverse_penalty"), [(["-7", "900"], 1.0), (["1", "2", "3"], 0.01)]
)
def test_fit_converges_to_reference_minimum(spark, kinds, inverse_penalty):
    rows = generate_clustered_rows(kinds)
    df = create_df(spark, SCHEMA, *rows).withColumn(
        "kind", col("kind").cast("smallint")
    )
    classifier = Classifier.fit(df, TASK, FitSettings(inverse_penalty))
    reference_fit = ExactFit(
        [row[1:3] for row in rows], [row[3] for row in rows], inverse_penalty
    )
    assert classifier.objective(df, inverse_penalty) == pytest.approx(
        reference_fit.minimum, rel=1e-4
    )
    assert dict(classifier.score(df).dtypes)["prediction"] == "smallint"


def test_duplicate_samples_are_weighted_by_count(spark):
    rows = generate_clustered_rows("abc") + generate_clustered_rows("cab", count=6) * 40
    df = create_df(spark, SCHEMA, *rows)
    reference_fit = ExactFit([row[1:3] for row in rows], [row[3] for row in rows])
    weighted_task, weighted_df = TASK.condense(df)
    classifier = Classifier.fit(weighted_df, weighted_task)
    assert (weighted_df.count(), classifier.train_rows) == (306, 540)
    assert classifier.objective(df) == pytest.approx(reference_fit.minimum, rel=1e-4)
    expected = overall_scores(classifier.assess(df))
    assert overall_scores(
        classifier.assess(weighted_df, weighted_task.copies)
    ) == pytest.approx(expected)


def test_only_rows_with_finite_features_are_scored(spark, model):
    scored_df = model.score(
        create_df(spark, SCHEMA, *INVALID_ROWS[:3], (1, 1e6, 500.0, None))
    )
    assert model.train_rows == 300
    predictions_df = scored_df.select("scored", "prediction", "confidence")
    assert_rows_equal(predictions_df, *[(False, None, None)] * 3, (True, "c", 1.0))


def test_score_rejects_input_not_matching_model_signature(samples, model):
    for invalid_df in (samples.drop("x"), samples.withColumn("x", lit("1"))):
        with pytest.raises(ModelError, match="lacks: x"):
            model.score(invalid_df)


def test_single_class_model_predicts_constant_with_bounded_loss_on_unseen_classes(
    samples,
):
    single_class_model = Classifier.fit(samples.filter("kind = 'a'"), TASK)
    row_count, log_loss, accuracy = overall_scores(single_class_model.assess(samples))
    assert (row_count, log_loss, accuracy) == pytest.approx(
        (300, -np.log(1e-15) * 2 / 3, 1 / 3)
    )


def test_class_metrics_match_known_confusion_matrix(spark):
    schema = "label int, prediction int, copies int"
    predictions_df = create_df(spark, schema, (0, 0, 2), (0, 1, 1), (3, 0, 1))
    assert_rows_equal(
        class_metrics(predictions_df, [0, 1, 2]),
        (0, 3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 0.5, 0.75),
        (1, 0, 1, 0, 0.0, 0.0, 0.0, 0.5, 0.75),
        (2, 0, 0, 0, 0.0, 0.0, 0.0, 0.5, 0.75),
        (3, 1, 0, 0, 0.0, 0.0, 0.0, 0.5, 0.75),
    )
    assert_rows_equal(
        class_metrics(predictions_df.limit(0), [5]),
        (5, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    ids_df = spark.range(5_000)
    split = Split(["id"], test_share=0.3)
    train_rows, test_rows = map(rows_of, split.apply(ids_df))
    assert (
        train_rows + test_rows == rows_of(ids_df) and abs(len(test_rows) - 1_500) < 140
    )
    assert rows_of(split.apply(ids_df.repartition(7))[1]) == test_rows
    assert rows_of(replace(split, seed=1).apply(ids_df)[1]) != test_rows


def test_each_run_is_logged_and_registered_as_next_version(home, job, samples):
    first_run = job.run(*Split(["id"]).apply(samples))
    first_run_entries = rows_of(job.log.entries())
    with pytest.raises(ModelError):
        job.run(samples.filter("id < 0"))
    second_run = job.run(samples)
    assert first_run.accuracy > 0.8 and (
        first_run.model_version,
        second_run.model_version,
    ) == (1, 2)
    assert first_run_entries < rows_of(job.log.entries())

    registered_model = RegisteredModel.named(
        home.spark, f"{home.catalog}.{home.schema}.m"
    )
    assert (
        registered_model.load(1).classifier.train_rows
        < registered_model.load().classifier.train_rows
    )
    previous, latest = registered_model.versions().orderBy("model_version").collect()
    assert (previous.is_latest, latest.is_latest, latest.run_id) == (
        False,
        True,
        second_run.run_id,
    )
    assert latest.signature.inputs == [("x", "double"), ("y z", "double")]
    assert ("prediction", "string") in latest.signature.outputs and len(
        latest.input_example
    ) == 5
    with pytest.raises(ModelError, match="no version 3"):
        registered_model.load(3)


def test_version_comparison_counts_fixes_and_regressions(job, samples):
    for label in "ab":
        job.run(samples.filter(col("kind") == label))
    assert_rows_equal(
        job.registry.compare(samples.filter("id < 4"), [1, 2]),
        (1, 4, 0.5, 0, 0, 0),
        (2, 4, 0.25, 4, 1, 2),
    )


def test_run_daily_stops_registering_at_first_day_without_samples(job, samples):
    timestamped_df = samples.withColumn("at", timestamp_seconds(lit(86_400)))
    with pytest.raises(ModelError):
        job.run_daily(
            timestamped_df, "at", [date(1970, 1, 2), date(1970, 1, 3)], Split(["id"])
        )
    assert job.registry.versions().count() == 0


def test_penalty_search_logs_every_candidate(job, samples):
    results = job.search_penalty(samples, [1e-4, 1.0], col("id"), folds=2)
    assert select_best_penalty(results) == 1.0
    penalty_log_df = job.log.entries().filter("entry_name = 'inverse_penalty'")
    assert_rows_equal(
        penalty_log_df.select("run_number", "text_value"), (1, "0.0001"), (2, "1.0")
    )
    assert select_best_penalty(dict.fromkeys([10.0, 0.1], Scores(1, 0.5, 1.0))) == 0.1


def test_stream_scoring_equals_batch_scoring_across_restarts(
    home, samples, model, tmp_path
):
    unlabelled_df = samples.withColumns(
        {"sample_id": col("id"), "species": lit(None).cast("int")}
    )
    version = ModelVersion(4, model)
    source = FileSource(str(tmp_path), schema=unlabelled_df.schema)
    for batch_filter in ("id < 100", "id >= 100"):
        unlabelled_df.filter(batch_filter).write.parquet(str(tmp_path), "append")
        scored_df = score_unlabelled(home, version, source.stream(home.spark))
    assert rows_of(scored_df) == rows_of(
        version.score(unlabelled_df).select(scored_df.columns)
    )


def test_training_cleans_up_temp_files(spark, job, samples):
    files_before = get_shared_folder(spark).names()
    job.run(samples)
    job.search_penalty(samples, [1.0], col("id"), folds=2)
    assert get_shared_folder(spark).names() == files_before
