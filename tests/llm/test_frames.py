from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrameWriter

from smeltery.llm.frames import settle, materialize_with_cleanup
from smeltery.storage import get_shared_folder
from tests.llm.support import get_new_result_labels
from tests.support import assert_rows_equal

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_concurrent_writes_leave_session_conf_unchanged(spark, monkeypatch):
    original_conf = spark.conf.get(MAX_BATCH_BYTES_CONF)
    first_started = Event()
    second_started = Event()
    original_write = DataFrameWriter.parquet

    def write_in_fifo_order(writer, *args, **kwargs):
        if first_started.is_set():
            second_started.set()
            first_future.result(60)
        else:
            first_started.set()
            second_started.wait(60)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_in_fifo_order)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(settle, spark.range(1), "first")
        assert first_started.wait(60)
        assert settle(spark.range(2), "second").count() == 2
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_conf


def test_cleanup_keeps_only_outermost_and_preexisting_results(spark):
    existing_df = settle(spark.range(2), "earlier")
    existing_names = get_shared_folder(spark).names()

    def build_outer_df():
        inner_df = materialize_with_cleanup(
            spark, lambda: settle(existing_df, "step"), "inner"
        )
        assert get_new_result_labels(spark, existing_names) == ["inner"]
        return inner_df.union(settle(inner_df, "step"))

    assert_rows_equal(
        materialize_with_cleanup(spark, build_outer_df, "outer"), *[(0,), (1,)] * 2
    )
    assert_rows_equal(existing_df, (0,), (1,))
    assert get_new_result_labels(spark, existing_names) == ["outer"]


def test_cleans_up_intermediate_files_on_failure(spark):
    existing_names = get_shared_folder(spark).names()

    def build_failing_df():
        return settle(
            settle(spark.range(2), "step").selectExpr("1 / id AS share"), "step"
        )

    with pytest.raises(ArithmeticException):
        materialize_with_cleanup(spark, build_failing_df, "failed")
    settle(spark.range(1), "later")
    assert get_new_result_labels(spark, existing_names) == ["later"]
