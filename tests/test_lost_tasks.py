"""Task retry tests: every task fails once after processing its data to simulate executor loss."""

from datetime import UTC, datetime

from pyspark import TaskContext

from smeltery.operators.payloads import Payload
from smeltery.plans.runner import run_spec
from smeltery.plans.spec import Spec, TableTarget
from smeltery.plans.steps import Custom, KeepLatest
from smeltery.sources.files import FileSource
from smeltery.sources.messages import MESSAGE_SCHEMA, MessageFiles
from smeltery.streaming.bronze import Ingestion, bronze_table
from tests.support import assert_rows_equal, create_df


def dying_once(rows):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_load_writes_and_counts_rows_exactly_once_on_task_retry(home, tmp_path):
    raw_path = str(tmp_path / "raw")
    flaky_step = Custom(dying_once, row_wise=True, repeatable=True)
    home.spark.range(0, 12, 1, 2).selectExpr("id", "id % 3 AS key").write.parquet(
        raw_path
    )
    steps = [flaky_step, KeepLatest(["key"], ["id"]), flaky_step]
    spec = Spec(
        FileSource(raw_path),
        TableTarget("t"),
        steps,
        expectations={"even": "id % 2 = 0"},
    )
    result = run_spec(home.spark, spec, home.catalog, home.schema, count_steps=True)
    assert_rows_equal(result.read(), (9, 0), (10, 1), (11, 2))
    assert [step.rows_out for step in result.steps] == [12, 12, 3, 3]
    assert result.expectations == [("even", 1, 2)]


def test_ingestion_writes_and_counts_messages_exactly_once_on_task_retry(
    home, tmp_path
):
    topic_path = str(tmp_path / "topic")
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [(None, b'{"n": %d}' % n, "t", 0, n, timestamp, 0) for n in range(3)]
    create_df(home.spark, MESSAGE_SCHEMA, *rows).write.parquet(topic_path)

    def flaky_parse(messages_df):
        return dying_once(Payload("n bigint").to_bronze(messages_df))

    expectations = {"positive": "parsed_records.n > 0"}
    ingestion = Ingestion(
        MessageFiles(topic_path), flaky_parse, bronze_table(home, "t"), expectations
    )
    assert_rows_equal(ingestion.run().select("parsed_records.n"), (0,), (1,), (2,))
    assert_rows_equal(ingestion.expectation_totals(), ("positive", 2, 1))
