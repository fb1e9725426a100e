"""Route valid messages to a clean table and invalid ones, with raw bytes, to a quarantine table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from smeltery.operators.payloads import Payload, drop_raw_bytes
from smeltery.sources.messages import MESSAGE_COLUMNS, MessageSource
from smeltery.storage import cached
from smeltery.streaming.runs import Batch, consume
from smeltery.streaming.tables import StreamTable

DEFAULT_REASONS = {
    "blank": "body_kind = 'blank'",
    "broken": "body_kind = 'broken'",
    "mistyped": "body_kind = 'mistyped'",
    "no_topic": "topic IS NULL",
}


@dataclass(frozen=True)
class QuarantineIngestion:
    """An ingestion that writes each message exactly once, to either `clean` or `quarantine`.

    Valid messages are stored parsed; invalid ones are stored with their raw bytes and a `reason`.
    `reasons` maps names to SQL predicates on the parsed message. The first match is recorded.
    """

    source: MessageSource
    payload: Payload
    clean: StreamTable
    quarantine: StreamTable
    reasons: Mapping[str, str] = field(default_factory=DEFAULT_REASONS.copy)

    def run(self, every: str | None = None) -> None:
        """Resume from the last checkpoint. A single streaming query writes to both tables."""
        stream_df = self._judged(self.source.stream(self.clean.namespace.spark))
        routes = [
            (self.clean, _select_valid_rows),
            (self.quarantine, _select_quarantined_rows),
        ]
        for table, select_rows in routes:
            table.prepare(select_rows(stream_df).schema)

        def process_batch(batch: Batch) -> None:
            with cached(batch.rows) as batch_df:
                for table, select_rows in routes:
                    table.append(select_rows(batch_df), batch.is_replay)

        consume(
            stream_df,
            self.clean.progress,
            process_batch,
            every,
            self.source.backlog_needs_skipping,
        )

    def release(self, repair: Callable[[DataFrame], DataFrame]) -> None:
        """Reprocess quarantined messages with `repair` and append valid ones to the clean table.

        Messages already in the clean table are skipped, and the originals remain in quarantine.
        Call this between streaming runs.
        """
        repaired_df = repair(self.quarantine.read().select(*MESSAGE_COLUMNS))
        self.clean.append_missing(
            _select_valid_rows(self._judged(repaired_df)), is_replay=True
        )

    def _judged(self, messages_df: DataFrame) -> DataFrame:
        """Parse messages and add the quarantine `reason`. Only invalid rows keep raw bytes."""
        reason = coalesce(
            *[when(expr(rule), name) for name, rule in self.reasons.items()]
        )
        is_invalid = col("reason").isNotNull()
        return (
            self.payload.with_audit_columns(self.payload.parse(messages_df))
            .withColumn("reason", reason)
            .withColumns(
                {name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")}
            )
        )


def _select_valid_rows(judged: DataFrame) -> DataFrame:
    return drop_raw_bytes(judged.filter(col("reason").isNull())).drop("reason")


def _select_quarantined_rows(judged: DataFrame) -> DataFrame:
    return judged.filter(col("reason").isNotNull()).drop("parsed_records")
