"""Start streaming queries from their checkpoints and await termination.

Without `every`, a query processes all available input and then stops. With a trigger interval such
as `1 minute`, it polls for new input until it is stopped.
"""

import secrets
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.catalog import Namespace
from smeltery.storage import StoragePath

# PySpark starts its callback server on first use, and that initialization is not thread-safe.
_FIRST_CALLBACK_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. On replay, an earlier attempt may have written some or all of its rows."""

    rows: DataFrame
    id: int
    is_replay: bool


def consume(
    stream_df: DataFrame,
    progress_dir: StoragePath,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
    skip_backlog: bool = False,
) -> None:
    """Call `process_batch` on each micro-batch. A failed batch is replayed on the next run.

    With `skip_backlog`, the first run checkpoints past existing input without processing it.
    """
    checkpoint_dir = progress_dir / "checkpoint"
    marker_file = progress_dir / "last-batch-started"
    if not marker_file.exists():
        if skip_backlog:
            _await_termination(
                start_foreach_batch(
                    stream_df, checkpoint_dir, lambda batch_df, batch_id: None
                )
            )
        marker_file.write_text("-1")
    # An interrupted write leaves the marker empty; in that case, treat every batch as a replay.
    last_started_id = float(marker_file.read_text() or "inf")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_file.write_text(str(batch_id))
        _configure_batch_session(batch_df.sparkSession)
        process_batch(Batch(batch_df, batch_id, batch_id <= last_started_id))

    _await_termination(start_foreach_batch(stream_df, checkpoint_dir, on_batch, every))


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: StoragePath,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a non-blocking query that calls `on_batch` with each batch's DataFrame and ID."""
    with _FIRST_CALLBACK_LOCK:
        writer = _create_stream_writer(stream_df, checkpoint_dir, every).foreachBatch(
            on_batch
        )
    return writer.start()


def append_stream(
    stream_df: DataFrame,
    namespace: Namespace,
    table: str,
    every: str | None = None,
    **write_options: object
) -> None:
    """Append a stream to a table exactly once using Spark's built-in sink. No key is required.

    `write_options` accepts `format` and `partitionBy`. This stream must be the table's only writer.
    """
    qualified_name = namespace.qualify(table)
    checkpoint_dir = namespace.location / "stream-progress" / table
    _await_termination(
        _create_stream_writer(stream_df, checkpoint_dir, every).toTable(
            qualified_name, **{"format": "parquet", **write_options}
        )
    )
    namespace.spark.catalog.refreshTable(qualified_name)


def _configure_batch_session(session: SparkSession) -> None:
    """Configure a micro-batch's session. Each query has its own clone, so others are unaffected."""
    # Use a unique staging directory so appends don't commit files left behind by a killed run.
    session.conf.set("mapreduce.job.application.attempt.id", secrets.randbits(31))
    # Let AQE coalesce small cached batches, which otherwise write one file per shuffle partition.
    session.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)


def _create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: StoragePath, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", str(checkpoint_dir)
    ).trigger(**trigger)


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
