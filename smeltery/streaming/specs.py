"""Apply a spec incrementally to files as they arrive."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from smeltery.catalog import Namespace
from smeltery.errors import SpecError
from smeltery.operators.expectations import RowCounter
from smeltery.operators.reports import empty_dataframe
from smeltery.plans.runner import apply_step
from smeltery.plans.spec import Spec, TableTarget
from smeltery.sources.files import FileSource
from smeltery.storage import StoragePath
from smeltery.streaming.counts import BatchCounts
from smeltery.streaming.runs import Batch, append_stream, consume


def stream_spec(
    spark: SparkSession,
    spec: Spec,
    catalog: str,
    schema: str,
    every: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Ingest each new file from the spec's source exactly once and return the target table.

    Files are read with the source schema, falling back to the spec's. Steps that compare across
    rows cannot be evaluated per file and are rejected before the stream starts. Expectations only
    record counts, available from `get_stream_counts`. `after_batch` is called with each batch ID
    once that batch has been written.
    """
    source = spec.source
    target = spec.target
    namespace = Namespace(spark, catalog, schema)
    if not isinstance(source, FileSource):
        raise SpecError("a streamed spec needs a file source")
    if not isinstance(target, TableTarget) or target.mode.lower() != "append":
        raise SpecError("a streamed spec needs a table target in mode append")
    uses_plain_files = namespace.keeps_plain_files(target.format)
    if not uses_plain_files and (spec.expectations or after_batch):
        raise SpecError(
            "only a stream into a table of plain files can be followed batch by batch"
        )
    for position, step in enumerate(spec.all_steps, start=1):
        if not step.row_wise:
            raise SpecError(f"step {position} ({step.name}) cannot run on a stream")

    stream_df = replace(source, schema=source.schema or spec.schema).stream(spark)
    for position, step in enumerate(spec.all_steps, start=1):
        stream_df = apply_step(stream_df, step, position)
    try:
        stream_df.selectExpr(*spec.expectations.values())
    except AnalysisException as error:
        raise SpecError(f"expectations: {error.getMessage()}") from error
    table = str(target)
    write_options = {
        "format": target.format,
        "partitionBy": list(target.partition_by) or None,
    }
    if not uses_plain_files:
        append_stream(stream_df, namespace, table, every, **write_options)
        return target.read(namespace)

    target.write(
        empty_dataframe(spark, stream_df.schema).to(stream_df.schema.toNullable()),
        namespace,
    )
    progress_dir = _progress_path(namespace, table)
    target_schema = target.read(namespace).schema

    def process_batch(batch: Batch) -> None:
        """Stage the batch once, then move its files into the table. Idempotent without a key."""
        staging_dir = progress_dir / "batches" / str(batch.id)
        if not staging_dir.exists():
            counter = RowCounter(batch.rows, spec.expectations)
            temp_dir = progress_dir.unique_child("draft")
            counter.rows.to(target_schema).write.save(str(temp_dir), **write_options)
            get_stream_counts(namespace, table).add(batch.id, counter.counts)
            temp_dir.move_to(staging_dir)
        namespace.add_files(table, staging_dir)
        if after_batch:
            after_batch(batch.id)

    consume(stream_df, progress_dir, process_batch, every)
    spark.catalog.refreshTable(namespace.qualify(table))
    return target.read(namespace)


def get_stream_counts(namespace: Namespace, table: str) -> BatchCounts:
    """Return the expectation counts recorded by the spec that streams into `table`."""
    return BatchCounts(_progress_path(namespace, table) / "expectations")


def _progress_path(namespace: Namespace, table: str) -> StoragePath:
    return namespace.location / "stream-progress" / table
