"""Classification jobs: predict flower species from measurements and LCD colour from sensor data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltery.catalog import Namespace
from smeltery.functions.times import utc_midnight
from smeltery.jobs.inputs import raw_path, read_raw
from smeltery.jobs.sensors import SENSOR, sensor_file_source
from smeltery.ml.classifier import Classifier
from smeltery.ml.metrics import class_metrics
from smeltery.ml.registry import ModelVersion, RegisteredModel
from smeltery.ml.samples import Split, Task
from smeltery.ml.training import TrainingJob, select_best_penalty
from smeltery.operators.reports import create_report
from smeltery.sources.files import FileSource
from smeltery.sources.messages import MESSAGE_KEY
from smeltery.streaming.runs import append_stream

SPECIES = Task(
    ["sepal_length", "sepal_width", "petal_length", "petal_width"], label="species"
)
SAMPLE_SPLIT = Split(["sample_id"], test_share=0.2, seed=42)
RETRAINING_DATES = (date(2025, 3, 14), date(2025, 3, 15), date(2025, 3, 16))

LAMP = Task(["battery_level", "c02_level", "humidity"], label="lcd")
LAMP_COLOURS = ("green", "yellow", "red")


def create_species_job(
    spark: SparkSession,
    experiment: str,
    catalog: str,
    model_name: str,
    schema: str = "default",
) -> TrainingJob:
    """Create the flower species training job, which registers `catalog.schema.model_name`."""
    tags = {"Training Info": "Basic LR model for flower data"}
    return TrainingJob(
        spark, SPECIES, experiment, catalog, model_name, schema, tags=tags
    )


def classifier_train_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the samples, evaluate on the rest, log the run and register the model.

    Returns each usable sample with its train/test assignment (`side`), the registered model's
    prediction and the accuracy.
    """
    job = _create_isolated_species_job(spark)
    samples = SPECIES.usable(_read_flower_samples(spark, data_dir))
    run = job.run(*SAMPLE_SPLIT.apply(samples))
    return (
        job.registry.load(run.model_version)
        .score(samples)
        .select("sample_id", SAMPLE_SPLIT.side.alias("side"), "species", "prediction")
        .withColumn("accuracy", lit(run.accuracy).cast("double"))
    )


def classifier_train_test_split(
    spark: SparkSession, data_dir: str, split: Split = SAMPLE_SPLIT
) -> DataFrame:
    """Save the usable samples, partitioned by `side` (train or test), for later training runs."""
    namespace = Namespace.fresh(spark, "flowers")
    samples = SPECIES.usable(_read_flower_samples(spark, data_dir))
    namespace.save(
        samples.withColumn("side", split.side),
        "samples",
        "overwrite",
        partition_by=["side"],
    )
    return namespace.read("samples").select("sample_id", "species", "side")


def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all usable samples and return the coefficients with the final objective value."""
    samples = _read_flower_samples(spark, data_dir)
    model = Classifier.fit(samples, SPECIES)
    objective = model.objective(samples)
    return create_report(
        spark,
        [(*term, objective, model.train_rows) for term in model.terms()],
        "species int, term string, coefficient double, objective double, train_rows bigint",
    )


def classifier_class_metrics(
    spark: SparkSession, data_dir: str, test_start_date: date = date(2025, 3, 13)
) -> DataFrame:
    """Return per-species metrics for samples measured on or after `test_start_date`.

    The model is fitted on earlier samples and those with a null `measured_at`.
    """
    samples = _read_flower_samples(spark, data_dir)
    is_test = col("measured_at") >= utc_midnight(test_start_date)
    model = Classifier.fit(samples.filter(~is_test | is_test.isNull()), SPECIES)
    metrics = class_metrics(model.assess(samples.filter(is_test)), model.classes)
    return metrics.withColumnRenamed("label", "species")


def classifier_run_log(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Train `num_runs` times in a new experiment and return its run log."""
    job = _create_isolated_species_job(spark)
    splits = SAMPLE_SPLIT.apply(_read_flower_samples(spark, data_dir))
    for _ in range(num_runs):
        job.run(*splits)
    return job.log.entries().drop("experiment", "run_id", "logged_at")


def classifier_daily_retrain(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RETRAINING_DATES
) -> DataFrame:
    """Retrain on the samples available as of each run date and return the registered versions."""
    job = _create_isolated_species_job(spark)
    job.run_daily(
        _read_flower_samples(spark, data_dir), "measured_at", run_dates, SAMPLE_SPLIT
    )
    return job.registry.versions().selectExpr(
        "model_version",
        "date(tags.run_date) AS run_date",
        "bigint(metrics.train_rows + metrics.test_rows) AS usable_rows",
        "array_join(signature.inputs.name, ',') AS signature_inputs",
        "metrics.accuracy AS accuracy",
        "is_latest",
    )


def classifier_version_comparison(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2025, 3, 4), date(2025, 3, 13)),
) -> DataFrame:
    """Compare each run date's model version with the first on a shared holdout set."""
    job = _create_isolated_species_job(spark)
    samples = _read_flower_samples(spark, data_dir)
    runs = job.run_daily(samples, "measured_at", run_dates, SAMPLE_SPLIT)
    holdout_df = samples.filter(col("measured_at") >= utc_midnight(max(run_dates)))
    return job.registry.compare(holdout_df, [run.model_version for run in runs])


def classifier_penalty_search(
    spark: SparkSession, data_dir: str, candidates: Sequence[float] = (0.01, 1.0, 100.0)
) -> DataFrame:
    """Compare regularization strengths with 3-fold cross-validation, logging each as a run."""
    job = _create_isolated_species_job(spark)
    results = job.search_penalty(
        _read_flower_samples(spark, data_dir), candidates, col("sample_id")
    )
    best_candidate = select_best_penalty(results)
    return create_report(
        spark,
        [
            (candidate, *scores, candidate == best_candidate)
            for candidate, scores in results.items()
        ],
        "inverse_penalty double, scored_rows bigint, log_loss double, accuracy double, "
        "is_best boolean",
    )


def registered_model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples with the registered model and write the predictions to a table."""
    samples = _read_flower_samples(spark, data_dir)
    namespace, model = _train_and_load_species_model(spark, samples)
    columns = ["sample_id", "scored", "prediction", "confidence"]
    namespace.save(
        model.score(samples).select(*columns, "model_version"),
        "predictions",
        "overwrite",
    )
    return namespace.read("predictions").select(columns)


def score_unlabelled(
    namespace: Namespace, model: ModelVersion, stream: DataFrame
) -> DataFrame:
    """Append a prediction for each new unlabelled sample and return the predictions table."""
    scored_df = model.score(stream.filter(col("species").isNull()))
    columns = ["sample_id", "scored", "prediction", "model_version"]
    append_stream(scored_df.select(columns), namespace, "stream_predictions")
    return namespace.read("stream_predictions")


def registered_model_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the samples and score the unlabelled ones with the registered model."""
    samples = _read_flower_samples(spark, data_dir)
    namespace, model = _train_and_load_species_model(spark, samples)
    source = FileSource(raw_path(data_dir, "flower_samples"), schema=samples.schema)
    return score_unlabelled(namespace, model, source.stream(spark))


def sensor_lcd_classifier(
    spark: SparkSession, data_dir: str, test_start_date: date = date(2025, 3, 12)
) -> DataFrame:
    """Train on messages before `test_start_date` and predict the LCD colour from that date on."""
    namespace = Namespace.fresh(spark, "lamps")
    columns = [*LAMP.features, LAMP.label]
    parsed_df = SENSOR.fields(sensor_file_source(data_dir).read(spark), *columns)
    # Materialize the parsed readings because training and scoring scan them several times.
    namespace.save(
        parsed_df.select(*MESSAGE_KEY, "msg_timestamp", *columns), "lamp_readings"
    )
    readings = namespace.read("lamp_readings").dropna(subset=LAMP.features)

    is_test = col("msg_timestamp") >= utc_midnight(test_start_date)
    labelled_df = readings.filter(col("lcd").isin(*LAMP_COLOURS))
    tags = {"Training Info": "Lamp colour from sensor readings"}
    job = TrainingJob(
        spark,
        LAMP,
        "lamps",
        namespace.catalog,
        "lamp_colour",
        namespace.schema,
        tags=tags,
    )
    run = job.run(train=labelled_df.filter(~is_test), test=labelled_df.filter(is_test))
    scored_df = job.registry.load(run.model_version).score(readings.filter(is_test))
    return scored_df.select(
        *MESSAGE_KEY, "lcd", col("prediction").alias("predicted_lcd")
    )


def _read_flower_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "flower_samples")


def _create_isolated_species_job(spark: SparkSession) -> TrainingJob:
    namespace = Namespace.fresh(spark, "flowers")
    return create_species_job(
        spark, "flowers", namespace.catalog, "species", namespace.schema
    )


def _train_and_load_species_model(
    spark: SparkSession, samples: DataFrame
) -> tuple[Namespace, ModelVersion]:
    """Train on all usable samples and load the registered model by name, as a scoring job would."""
    job = _create_isolated_species_job(spark)
    job.run(samples)
    registered_model = RegisteredModel.named(spark, str(job.registry))
    return registered_model.namespace, registered_model.load()
