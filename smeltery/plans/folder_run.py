"""Run every spec in a configuration folder, continuing if individual specs fail."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from smeltery.catalog import Namespace
from smeltery.errors import SmelteryError, SpecError
from smeltery.journal import Journal, Record
from smeltery.operators.dedupe import keep_newest
from smeltery.plans.runner import run_spec
from smeltery.plans.spec_files import SpecFolder

_log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    attempt int, spec_name string, status string, target_table string,
    rows_read bigint, rows_written bigint, error string
"""
FINISHED_STATUSES = ("loaded", "skipped")


def run_folder(specs: SpecFolder, catalog: str, schema: str, run_id: str) -> DataFrame:
    """Run all specs in name order and return one outcome per spec.

    The status is `loaded`, `skipped` (by mode `ignore`), `invalid` (spec error) or `failed` (data
    or target error). Each outcome is persisted immediately. Rerunning with the same `run_id` skips
    finished specs and retries the rest. A spec interrupted after its write but before its outcome
    is recorded runs again, which is idempotent in every mode except `append`.
    """
    names = specs.names()
    if not names:
        raise SpecError(f"there is no spec in {specs.path}")
    location = Namespace(specs.spark, catalog, schema).location
    journal = Journal((location / "spec-runs").named_for(run_id), _OUTCOME_SCHEMA)
    history = [outcome for entry in journal.names() for outcome in journal.get(entry)]
    finished = {
        outcome["spec_name"]
        for outcome in history
        if outcome["status"] in FINISHED_STATUSES
    }
    for name in names:
        if name not in finished:
            _record(
                journal,
                {"spec_name": name, **_try_run_spec(specs, name, catalog, schema)},
            )
    return keep_newest(journal.read(), ["spec_name"], ["attempt"]).drop("attempt")


def _record(journal: Journal, outcome: Record) -> None:
    journal.add_next(lambda attempt: [{**outcome, "attempt": attempt}])


def _try_run_spec(specs: SpecFolder, name: str, catalog: str, schema: str) -> Record:
    try:
        spec = specs.load(name)
        rows_read = spec.source.read(specs.spark).count()
        result = run_spec(specs.spark, spec, catalog, schema)
    except (SmelteryError, PySparkException, Py4JJavaError) as error:
        status = "invalid" if isinstance(error, SpecError) else "failed"
        _log.error("%s spec %s: %s", status, name, error)
        return {"status": status, "error": str(error)}
    if result.rows_written is None:
        return {"status": "skipped", "target_table": str(result.target)}
    return {
        "status": "loaded",
        "target_table": str(result.target),
        "rows_read": rows_read,
        "rows_written": result.rows_written,
    }
