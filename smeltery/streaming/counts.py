"""Per-batch expectation counts for a stream, written idempotently so replays do not double count."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.journal import Journal
from smeltery.operators.expectations import ExpectationCount
from smeltery.operators.reports import create_report
from smeltery.storage import StoragePath

_SCHEMA = "batch_id bigint, expectation string, passed_rows bigint, failed_rows bigint"


@dataclass(frozen=True)
class BatchCounts:
    folder: StoragePath

    def add(self, batch_id: int, counts: Iterable[ExpectationCount]) -> None:
        records = [{"batch_id": batch_id, **count._asdict()} for count in counts]
        Journal(self.folder, _SCHEMA).add(batch_id, records)

    def read(self) -> DataFrame:
        """Return `passed_rows` and `failed_rows` for each `batch_id` and `expectation`."""
        return Journal(self.folder, _SCHEMA).read()

    def totals(self, expectations: Iterable[str]) -> DataFrame:
        """Sum the counts over all batches, with zeros for `expectations` that have no counts yet."""
        zeros_df = create_report(
            self.folder.spark, [(None, name, 0, 0) for name in expectations], _SCHEMA
        )
        sums = [F.sum(name).alias(name) for name in ("passed_rows", "failed_rows")]
        return self.read().unionByName(zeros_df).groupBy("expectation").agg(*sums)
