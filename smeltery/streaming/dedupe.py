"""Deduplicate a stream into a table, regardless of how late duplicates arrive."""

from pyspark.sql import DataFrame

from smeltery.operators.dedupe import deduplicate
from smeltery.streaming.runs import Batch, consume
from smeltery.streaming.tables import StreamTable


def append_distinct(
    stream_df: DataFrame, table: StreamTable, trigger_interval: str | None = None
) -> DataFrame:
    """Append the stream to `table`, deduplicated on the table's key, and return the table.

    A watermark would miss late duplicates, and without one streaming state grows unbounded. The
    table itself therefore serves as the state: each batch is deduplicated by key and checked
    against the keys in the partitions it touches. Duplicates must fall in the same partition.
    """
    table.prepare(stream_df.schema)

    def process_batch(batch: Batch) -> None:
        table.append_missing(deduplicate(batch.rows, table.key), batch.is_replay)

    consume(stream_df, table.progress, process_batch, trigger_interval)
    return table.read()
