"""Upsert per-key aggregates from a stream into a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from smeltery.operators.merge import MergeTarget
from smeltery.operators.reports import empty_dataframe
from smeltery.streaming.runs import Batch, consume


def merge_stream(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    target: MergeTarget,
    every: str | None = None,
) -> DataFrame:
    """Aggregate each batch, merge it into `target` exactly once, and return the target's rows.

    The target's `combine` must be independent of batch boundaries, as sums, maxima and sketch
    unions are. The table holds all state, so no watermark is needed and late data is never
    dropped. Each batch adds a delta, so compact the target between runs.
    """

    def process_batch(batch: Batch) -> None:
        target.merge(aggregate(batch.rows), "stream", batch.id)

    consume(stream_df, target.folder / "progress", process_batch, every)
    if not target.exists():
        target.merge(
            aggregate(empty_dataframe(stream_df.sparkSession, stream_df.schema)),
            "nothing",
        )
    return target.read()
