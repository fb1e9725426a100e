"""Test the classifier jobs against an exact reference solver for the same objective."""

from math import sqrt

import numpy as np
import pandas as pd
import pytest

from smeltery.jobs import classifiers
from smeltery.jobs.messages_sql import SENSOR_FIELDS
from tests.exact_fit import ExactFit

FEATURES = list(classifiers.SPECIES.features)


@pytest.fixture(scope="module")
def samples(duck):
    df = duck.table("flower_samples").to_arrow_table().to_pandas()
    df["finite"] = np.isfinite(df[FEATURES]).all(axis=1)
    return df.set_index("sample_id").sort_index()


@pytest.fixture(scope="module")
def usable(samples):
    return samples[samples.finite & samples.species.notna()]


def fit_exact(df, inverse_penalty=1.0):
    return ExactFit(df[FEATURES], df.species, inverse_penalty)


def to_pandas_by_sample_id(df):
    return df.toArrow().to_pandas().set_index("sample_id").sort_index()


def assert_test_fraction_is_one_fifth(splits):
    assert set(splits) == {"train", "test"}
    assert abs((splits == "test").sum() - len(splits) / 5) <= 2 * sqrt(len(splits))


def assert_plausible_accuracy(accuracy, df):
    reference_accuracy = (fit_exact(df).predict(df[FEATURES]) == df.species).mean()
    assert abs(accuracy - reference_accuracy) <= 0.01 + 2 / sqrt(len(df) / 5)


def test_training_holds_out_one_fifth_and_reports_test_accuracy(
    spark, data_dir, usable
):
    result = to_pandas_by_sample_id(
        classifiers.classifier_train_register(spark, data_dir)
    )
    assert (result.species == usable.species).all()
    assert_test_fraction_is_one_fifth(result.side)
    expected = fit_exact(usable[result.side == "train"]).predict(usable[FEATURES])
    assert (result.prediction == expected).mean() >= 0.98
    holdout_accuracy = (result.prediction == result.species)[
        result.side == "test"
    ].mean()
    assert list(result.accuracy.unique()) == [pytest.approx(holdout_accuracy)]


def test_split_is_balanced_across_species_and_ids(spark, data_dir, usable):
    result = to_pandas_by_sample_id(
        classifiers.classifier_train_test_split(spark, data_dir)
    )
    assert (result.species == usable.species).all()
    species_groups = [group_df for _, group_df in result.groupby("species")]
    for subset_df in [result, result.head(len(result) // 2), *species_groups]:
        assert_test_fraction_is_one_fifth(subset_df.side)


def test_coefficients_minimize_objective(spark, data_dir, usable):
    result = classifiers.classifier_coefficients(spark, data_dir).toPandas()
    reference_model = fit_exact(usable)
    weights = result.pivot(index="species", columns="term", values="coefficient")
    objective = reference_model.objective(weights[["intercept", *FEATURES]].to_numpy())
    assert list(result.objective.unique()) == [pytest.approx(objective, rel=1e-9)]
    assert objective <= reference_model.minimum * 1.001
    assert set(result.train_rows) == {len(usable)}


def test_class_metrics_use_time_based_holdout(spark, data_dir, usable):
    is_test = usable.measured_at >= pd.Timestamp("2025-03-13", tz="UTC")
    actual = usable.species[is_test]
    expected = fit_exact(usable[~is_test]).predict(usable[is_test][FEATURES])
    rows = classifiers.classifier_class_metrics(spark, data_dir).collect()
    assert sorted(row.species for row in rows) == sorted(usable.species.unique())
    for row in rows:
        is_actual = actual == row.species
        is_expected = expected == row.species
        assert row.support == is_actual.sum()
        assert abs(row.predicted - is_expected.sum()) <= 1 + len(actual) / 100
        assert (
            abs(row.correct - (is_actual & is_expected).sum()) <= 1 + len(actual) / 100
        )
        assert row.accuracy > row.majority_share


def test_run_log_has_five_entries_per_run(spark, data_dir, usable):
    entries = classifiers.classifier_run_log(spark, data_dir).collect()
    assert sorted(entry[:4] for entry in entries) == [
        (run, *entry)
        for run in (1, 2)
        for entry in [
            ("metric", "accuracy", None),
            ("param", "max_iter", "100"),
            ("param", "random_state", "8888"),
            ("param", "solver", "lbfgs"),
            ("tag", "Training Info", "Basic LR model for flower data"),
        ]
    ]
    for entry in entries:
        if entry.entry_kind == "metric":
            assert_plausible_accuracy(entry.metric_value, usable)
        else:
            assert entry.metric_value is None


def test_daily_retraining_registers_one_version_per_day(spark, data_dir, usable):
    versions = sorted(classifiers.classifier_daily_retrain(spark, data_dir).collect())
    assert [row[:2] for row in versions] == list(
        enumerate(classifiers.RETRAINING_DATES, start=1)
    )
    for row in versions:
        history_df = usable[usable.measured_at < pd.Timestamp(row.run_date, tz="UTC")]
        assert row.usable_rows == len(history_df)
        assert row.signature_inputs == ",".join(FEATURES)
        assert row.is_latest == (row.model_version == 3)
        assert_plausible_accuracy(row.accuracy, history_df)


def test_penalty_search_uses_out_of_fold_predictions(spark, data_dir, usable):
    rows = classifiers.classifier_penalty_search(spark, data_dir).collect()
    assert [row.inverse_penalty for row in rows] == [0.01, 1, 100]
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.log_loss)
    ]
    for row in rows:
        losses, is_correct = [], []
        for _, fold in usable.groupby(usable.index % 3):
            model = fit_exact(usable.drop(fold.index), row.inverse_penalty)
            is_true_class = model.classes == fold.species.to_numpy()[:, None]
            losses += list(
                -np.log(model.probabilities(fold[FEATURES])[is_true_class].clip(1e-15))
            )
            is_correct += list(model.predict(fold[FEATURES]) == fold.species)
        assert row.scored_rows == len(usable)
        assert row.log_loss == pytest.approx(np.mean(losses), rel=0.02)
        assert row.accuracy == pytest.approx(np.mean(is_correct), abs=0.02)


def test_batch_scoring_covers_every_sample(spark, data_dir, samples, usable):
    result = to_pandas_by_sample_id(
        classifiers.registered_model_batch_scoring(spark, data_dir)
    )
    assert (result.scored == samples.finite).all()
    assert result[~result.scored][["prediction", "confidence"]].isna().all(axis=None)
    model = fit_exact(usable)
    scored_df = result[result.scored]
    features = samples[samples.finite][FEATURES]
    is_close = (
        abs(scored_df.confidence - model.probabilities(features).max(axis=1)) <= 0.02
    )
    assert (is_close & (scored_df.prediction == model.predict(features))).mean() >= 0.98


def test_stream_scoring_covers_unlabelled_samples(spark, data_dir, samples, usable):
    result = to_pandas_by_sample_id(
        classifiers.registered_model_stream_scoring(spark, data_dir)
    )
    unlabelled_df = samples[samples.species.isna()]
    assert (result.scored == unlabelled_df.finite).all() and set(
        result.model_version
    ) == {1}
    assert (result.prediction.notna() == result.scored).all()
    expected = fit_exact(usable).predict(unlabelled_df[unlabelled_df.finite][FEATURES])
    assert (result.prediction.dropna() != expected).sum() <= 1 + 0.02 * len(expected)


def test_predicts_lamp_colours_for_holdout_messages(spark, data_dir, duck):
    features = list(classifiers.LAMP.features)
    messages = duck.sql(f"""
        SELECT msg_partition, msg_offset, lcd, {", ".join(features)},
            eh_enqueued_date >= '2025-03-12' AS is_later
        FROM ({SENSOR_FIELDS}) ORDER BY 1, 2
        """)
    messages = messages.to_arrow_table().to_pandas().dropna(subset=features)
    test_df = messages[messages.is_later]
    train_df = messages[
        ~messages.is_later & messages.lcd.isin(classifiers.LAMP_COLOURS)
    ]
    rows = sorted(classifiers.sensor_lcd_classifier(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        row[:3] for row in test_df.itertuples(index=False)
    ]
    expected = ExactFit(train_df[features], train_df.lcd).predict(test_df[features])
    assert (expected != [row.predicted_lcd for row in rows]).sum() <= 1 + 0.02 * len(
        rows
    )


def test_version_comparison_uses_shared_holdout_set(spark, data_dir, usable):
    baseline, candidate = sorted(
        classifiers.classifier_version_comparison(spark, data_dir).collect()
    )
    test_df = usable[usable.measured_at >= pd.Timestamp("2025-03-13", tz="UTC")]
    assert (
        baseline.scored_rows == candidate.scored_rows == len(test_df)
        and baseline.changed_rows == 0
    )
    accuracy_gain = (candidate.fixed_rows - candidate.broken_rows) / len(test_df)
    assert candidate.accuracy == pytest.approx(baseline.accuracy + accuracy_gain)
    assert_plausible_accuracy(candidate.accuracy, usable)
