"""An append-only log of an experiment's training runs."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from smeltery.catalog import Namespace
from smeltery.journal import Journal

_LOG_SCHEMA = """
    experiment string, run_id string, run_number int, logged_at timestamp,
    entry_kind string, entry_name string, text_value string, metric_value double
"""


@dataclass(frozen=True)
class Experiment:
    namespace: Namespace
    name: str

    def log_run(
        self,
        parameters: Mapping[str, object],
        metrics: Mapping[str, float | None],
        tags: Mapping[str, str] | None = None,
    ) -> str:
        """Atomically log a run's parameters, metrics and tags, and return the run id."""
        run = {
            "experiment": self.name,
            "run_id": uuid.uuid4().hex,
            "logged_at": datetime.now(UTC),
        }
        entries = [
            {"entry_kind": kind, "entry_name": name, "text_value": str(value)}
            for kind, values in [("param", parameters), ("tag", tags or {})]
            for name, value in values.items()
        ] + [
            {"entry_kind": "metric", "entry_name": name, "metric_value": value}
            for name, value in metrics.items()
        ]
        self._runs.add_next(
            lambda run_number: [{**run, "run_number": run_number, **e} for e in entries]
        )
        return run["run_id"]

    def entries(self) -> DataFrame:
        """Return one row per parameter, tag and metric of every run. Runs are numbered from 1."""
        return self._runs.read()

    @property
    def _runs(self) -> Journal:
        runs_dir = (self.namespace.location / "experiment-runs").named_for(self.name)
        return Journal(runs_dir, _LOG_SCHEMA)
