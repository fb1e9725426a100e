"""Ingest a message topic into a bronze table partitioned by enqueue date, with backfill support."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from smeltery.catalog import Namespace
from smeltery.errors import SpecError, WriteRejectedError
from smeltery.functions.times import utc_midnight
from smeltery.operators.expectations import RowCounter, count_expectations
from smeltery.sources.messages import MESSAGE_KEY, MessageSource
from smeltery.streaming.counts import BatchCounts
from smeltery.streaming.runs import Batch, consume
from smeltery.streaming.tables import RESET_ALLOWED_PROPERTY, StreamTable

ENQUEUE_DATE_COLUMN = "eh_enqueued_date"


def bronze_table(
    namespace: Namespace,
    name: str,
    comment: str | None = None,
    reset_allowed: bool = False,
) -> StreamTable:
    """Define a message table. Full refresh is off by default, as topics have limited retention."""
    properties = {
        "quality": "bronze",
        RESET_ALLOWED_PROPERTY: str(reset_allowed).lower(),
    }
    return StreamTable(
        namespace, name, MESSAGE_KEY, ENQUEUE_DATE_COLUMN, comment, properties
    )


def read_date_range(table: StreamTable, start_date: date, end_date: date) -> DataFrame:
    """Read the messages enqueued in an inclusive date range. Other partitions are pruned."""
    return table.read().filter(col(ENQUEUE_DATE_COLUMN).between(start_date, end_date))


@dataclass(frozen=True)
class Ingestion:
    """Convert each `source` message to one row with `parse` and write it to `table` exactly once.

    `expectations` maps names to SQL conditions on the stored rows. They only record metrics: rows
    that violate them are still written.
    """

    source: MessageSource
    parse: Callable[[DataFrame], DataFrame]
    table: StreamTable
    expectations: Mapping[str, str] = field(default_factory=dict)

    def run(
        self,
        trigger_interval: str | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> DataFrame:
        """Resume ingestion from the last checkpoint and return the table.

        `after_batch` is called with each batch ID after the batch's rows have been written.
        """
        stream_df = self._prepared_stream()

        def process_batch(batch: Batch) -> None:
            self._store(batch)
            if after_batch:
                after_batch(batch.id)

        consume(
            stream_df,
            self.table.progress,
            process_batch,
            trigger_interval,
            self.source.backlog_needs_skipping,
        )
        return self.table.read()

    def full_refresh(self) -> None:
        """Make the next run start from scratch. Raises `WriteRejectedError` if resets are disabled."""
        if not self.table.namespace.has(self.table.name):
            self._prepared_stream()
        self.table.full_refresh()

    def batch_counts(self) -> DataFrame:
        """Return `passed_rows` and `failed_rows` for each `batch_id` and `expectation`."""
        return self._counts.read()

    def expectation_totals(self) -> DataFrame:
        """Return `passed_rows` and `failed_rows` for each `expectation`, summed over all batches."""
        return self._counts.totals(self.expectations)

    def backfill(self, start_date: date, end_date: date) -> None:
        """Reprocess an inclusive date range in batch mode and overwrite only those partitions.

        Raises `WriteRejectedError` unless the source and the table hold the same messages for the
        range. Otherwise the table would lose expired messages and end up with duplicates of those
        the stream has not yet read.
        """
        enqueued_at = col("msg_timestamp")
        end_exclusive = end_date + timedelta(days=1)
        messages_df = self.source.read(self.table.namespace.spark).filter(
            (enqueued_at >= utc_midnight(start_date))
            & (enqueued_at < utc_midnight(end_exclusive))
        )
        if _fingerprint(messages_df) != _fingerprint(
            read_date_range(self.table, start_date, end_date)
        ):
            raise WriteRejectedError(
                f"the source and {self.table.name} hold different messages for {start_date} to "
                f"{end_date}; let the stream catch up, or leave out days that have expired"
            )
        self.table.replace_partitions(self.parse(messages_df))

    def _prepared_stream(self) -> DataFrame:
        """Validate the expectation expressions, prepare the table and return the parsed stream."""
        stream_df = self.parse(self.source.stream(self.table.namespace.spark))
        try:
            stream_df.selectExpr(*self.expectations.values())
        except AnalysisException as error:
            raise SpecError(f"expectations: {error.getMessage()}") from error
        self.table.prepare(stream_df.schema)
        return stream_df

    @property
    def _counts(self) -> BatchCounts:
        return BatchCounts(self.table.folder / "expectations")

    def _store(self, batch: Batch) -> None:
        if not self.expectations:
            self.table.append(batch.rows, batch.is_replay)
            return
        if batch.is_replay:
            self.table.append(batch.rows, is_replay=True)
            counts = count_expectations(batch.rows, self.expectations)
        else:
            counter = RowCounter(batch.rows, self.expectations)
            self.table.append(counter.rows, is_replay=False)
            counts = counter.counts
        self._counts.add(batch.id, counts)


def _fingerprint(messages_df: DataFrame) -> tuple[int, int | None]:
    """Return the message count and a checksum of the keys, without shuffling the keys."""
    return tuple(messages_df.agg(count("*"), bit_xor(xxhash64(*MESSAGE_KEY))).first())
