"""The command line, through which a scheduler runs loads, ingestions and training.

The exit status is 0 on success, 1 if the request could not be carried out, and 2 for bad usage.
"""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from smeltery.catalog import SAVE_MODES, Namespace, preview_table
from smeltery.errors import SmelteryError
from smeltery.ml.registry import RegisteredModel
from smeltery.ml.samples import Split, Task
from smeltery.ml.training import TrainingJob
from smeltery.plans.folder_run import FINISHED_STATUSES, run_folder
from smeltery.plans.runner import run_named_spec
from smeltery.plans.spec_files import SpecFolder
from smeltery.session import get_session
from smeltery.sources.files import TableSource
from smeltery.streaming.ingestion_files import load_ingestion
from smeltery.streaming.specs import stream_spec

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or get_session(dict(options.conf))
    home = Namespace(
        spark, options.catalog or spark.catalog.currentCatalog(), options.schema
    )
    try:
        if not spark.catalog.databaseExists(str(home)):
            raise SmelteryError(f"there is no schema {home}")
        options.run(home, options)
    except SmelteryError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(home: Namespace, options: Options) -> None:
    """Run one spec of a configuration folder."""
    result = run_named_spec(
        _create_spec_folder(home, options), home.catalog, home.schema, options.spec
    )
    if result.rows_written is None:
        print(f"skipped {result.target}, which already exists")
        return
    print(f"wrote {result.rows_written} rows to {result.target}")
    for name, passed, failed in result.expectations:
        print(f"{name}: {passed} passed, {failed} failed")


def _load_all(home: Namespace, options: Options) -> None:
    """Run every spec of a configuration folder, or resume such a run."""
    results_df = run_folder(
        _create_spec_folder(home, options), home.catalog, home.schema, options.run_id
    )
    results = results_df.orderBy("spec_name").collect()
    for row in results:
        count_suffix = f", {row.rows_written} rows" if row.status == "loaded" else ""
        print(f"{row.spec_name}: {row.status}{count_suffix}")
    if unfinished_specs := [
        row.spec_name for row in results if row.status not in FINISHED_STATUSES
    ]:
        raise SmelteryError(f"not loaded: {', '.join(unfinished_specs)}")


def _watch(home: Namespace, options: Options) -> None:
    """Apply a spec to the files that have arrived since its last run."""
    spec = _create_spec_folder(home, options).load(options.spec)
    stream_spec(home.spark, spec, home.catalog, home.schema, options.every)
    print(f"{spec.target} is up to date")


def _ingest(home: Namespace, options: Options) -> None:
    """Append the new messages of a topic to its bronze table."""
    ingestion = load_ingestion(home, options.file, _resolve_variables(options))
    if options.full_refresh:
        ingestion.full_refresh()
    ingestion.run(options.every)
    print(f"{ingestion.table.name} is up to date")
    for name, passed, failed in sorted(ingestion.expectation_totals().collect()):
        print(f"{name}: {passed} passed, {failed} failed")


def _train(home: Namespace, options: Options) -> None:
    """Train a classifier on 80% of a table, log the run and register the model."""
    task = Task(options.features, options.label)
    tags = dict(options.tag)
    job = TrainingJob(
        home.spark,
        task,
        options.experiment,
        home.catalog,
        options.model,
        home.schema,
        tags=tags,
    )
    samples_df = TableSource(options.table).read(home.spark)
    run = job.run(*Split(options.identity).apply(samples_df))
    print(
        f"registered {job.registry} version {run.model_version} with accuracy {run.accuracy}"
    )


def _score(home: Namespace, options: Options) -> None:
    """Classify the rows of a table with a registered model."""
    model = RegisteredModel(home, options.model).load(options.version)
    predictions_df = model.score(TableSource(options.table).read(home.spark))
    status = (
        "wrote" if home.save(predictions_df, options.into, options.mode) else "skipped"
    )
    print(f"{status} {options.into} with version {model.number} of {options.model}")


def _preview(home: Namespace, options: Options) -> None:
    """Show a few rows of a table."""
    preview_table(home.spark, options.table, options.rows).show(options.rows)


def _create_spec_folder(home: Namespace, options: Options) -> SpecFolder:
    return SpecFolder(
        home.spark, options.folder, _resolve_variables(options), options.layer or None
    )


def _resolve_variables(options: Options) -> dict[str, str]:
    """Merge the environment with `--var` overrides, so passwords can stay off the command line."""
    return {**os.environ, **dict(options.var)}


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable[[Namespace, Options], None]
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__ or ""
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "--catalog", help="where results go (default: the current catalog)"
        )
        subparser.add_argument("--schema", default="default", help="where results go")
        subparser.add_argument("--conf", **assignment_kwargs, help="a Spark setting")
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load)
    load_all = add_command("load-all", _load_all)
    watch = add_command("watch", _watch)
    ingest = add_command("ingest", _ingest)
    for folder_parser in (load, load_all, watch):
        folder_parser.add_argument("folder", help="the configuration folder")
        folder_parser.add_argument(
            "--layer", default="bronze", help="the suffix of table names"
        )
    for spec_parser in (load, watch):
        spec_parser.add_argument(
            "spec", help="the name of its file, without .spec.yaml"
        )
    for config_parser in (load, load_all, watch, ingest):
        config_parser.add_argument(
            "--var", **assignment_kwargs, help="the value of a ${NAME} placeholder"
        )
    for stream_parser in (watch, ingest):
        stream_parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    load_all.add_argument(
        "--run-id", required=True, help="give it again to resume the run"
    )
    ingest.add_argument("file", help="the YAML file of the ingestion")
    ingest.add_argument(
        "--full-refresh", action="store_true", help="start the table anew"
    )

    train = add_command("train", _train)
    score = add_command("score", _score)
    preview = add_command("preview", _preview)
    for table_parser in (train, score, preview):
        table_parser.add_argument(
            "table", help="the qualified name of the table to read"
        )
    for model_parser in (train, score):
        model_parser.add_argument(
            "--model", required=True, help="its name within the schema"
        )
    train.add_argument(
        "--experiment", required=True, help="the log that the run is added to"
    )
    train.add_argument("--features", nargs="+", required=True, help="numeric columns")
    train.add_argument("--label", required=True, help="the column to predict")
    train.add_argument(
        "--identity", nargs="+", required=True, help="columns that identify a row"
    )
    train.add_argument("--tag", **assignment_kwargs, help="a note to log with the run")
    score.add_argument("--version", type=int, help="default: the latest")
    score.add_argument("--into", required=True, help="the table of predictions")
    score.add_argument("--mode", choices=SAVE_MODES, default="errorifexists")
    preview.add_argument("--rows", type=int, default=5)
    return parser
