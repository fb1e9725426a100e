"""Ingest workbooks as they are uploaded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from smeltery.catalog import Namespace
from smeltery.operators.reports import empty_dataframe
from smeltery.sources.workbooks import Workbooks
from smeltery.storage import cached
from smeltery.streaming.runs import Batch, consume
from smeltery.streaming.tables import StreamTable


@dataclass(frozen=True)
class WorkbookIngestion:
    """Exactly-once ingestion of sheet rows into `name`, with per-file status in `<name>_files`.

    `file_key` is the column that uniquely identifies an uploaded file, such as an ID or a path.
    """

    namespace: Namespace
    name: str
    schema: str | StructType
    file_key: str
    bind: str = "name"

    @property
    def rows(self) -> StreamTable:
        return StreamTable(self.namespace, self.name, [self.file_key, "sheet_row"])

    @property
    def files(self) -> StreamTable:
        """The per-upload audit table: `data_rows`, `error` and `status` (loaded or unreadable)."""
        return StreamTable(self.namespace, f"{self.name}_files", [self.file_key])

    def run(self, uploads_df: DataFrame, every: str | None = None) -> None:
        """Ingest a stream of uploads whose `content` column holds the workbook bytes."""
        uploads_df = uploads_df.select(self.file_key, "content")
        empty_workbooks = Workbooks.decode(
            empty_dataframe(self.namespace.spark, uploads_df.schema)
        )
        for table, df in self._outputs(empty_workbooks):
            table.prepare(df.schema)

        def process_batch(batch: Batch) -> None:
            with cached(Workbooks.decode(batch.rows).pages) as pages_df:
                for table, df in self._outputs(Workbooks(pages_df)):
                    table.append(df, batch.is_replay)

        consume(uploads_df, self.rows.progress, process_batch, every)

    def _outputs(self, workbooks: Workbooks) -> list[tuple[StreamTable, DataFrame]]:
        """Return (table, DataFrame) pairs in write order.

        Sheet rows come first so that a file is marked as loaded only after its rows are written.
        """
        status = when(col("error").isNull(), "loaded").otherwise("unreadable")
        return [
            (self.rows, workbooks.rows(self.schema, self.bind)),
            (self.files, workbooks.outcomes().withColumn("status", status)),
        ]
