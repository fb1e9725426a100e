"""Preview the first rows of a streaming DataFrame."""

import threading

import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.operators.reports import empty_dataframe
from smeltery.storage import get_shared_folder
from smeltery.streaming.runs import start_foreach_batch

_MAX_ROWS = 10_000


def preview_stream(stream_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` rows of a stream, or all available rows if there are fewer.

    Reads only as much input as needed, then stops the query and deletes its checkpoint.
    """
    if not 0 < count <= _MAX_ROWS:
        raise ValueError(f"a preview shows between 1 and {_MAX_ROWS} rows")
    spark = stream_df.sparkSession
    limit_reached = threading.Event()
    arrow_tables: list[pa.Table] = []

    def count_remaining_rows() -> int:
        return count - sum(map(len, arrow_tables))

    def collect_batch(batch_df: DataFrame, batch_id: int) -> None:
        if count_remaining_rows():
            arrow_tables.append(batch_df.limit(count_remaining_rows()).toArrow())
        if not count_remaining_rows():
            limit_reached.set()

    with get_shared_folder(spark).temporary_child("preview") as checkpoint_dir:
        query = start_foreach_batch(stream_df, checkpoint_dir, collect_batch)
        try:
            while query.isActive and not limit_reached.wait(0.05):
                pass
            if error := query.exception():
                raise error
        finally:
            query.stop()
    if not arrow_tables:
        return empty_dataframe(spark, stream_df.schema)
    return spark.createDataFrame(pa.concat_tables(arrow_tables), stream_df.schema)
