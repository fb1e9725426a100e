"""Tests for interrupted, restarted and out-of-order streams. All messages are synthetic."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, unix_seconds

from smeltery.errors import SchemaError, SourceError, SpecError, WriteRejectedError
from smeltery.jobs import readings
from smeltery.jobs.weather import create_weather_ingestion
from smeltery.operators.merge import MergeTarget
from smeltery.operators.payloads import Payload
from smeltery.plans.spec import Spec, TableTarget
from smeltery.plans.steps import Filter, KeepLatest, Select
from smeltery.sources.files import FileSource
from smeltery.sources.messages import (
    MESSAGE_SCHEMA,
    BrokerTopic,
    MessageFiles,
    rename_broker_columns,
    create_message_source,
)
from smeltery.storage import StoragePath, get_shared_folder
from smeltery.streaming.bronze import Ingestion, bronze_table, read_date_range
from smeltery.streaming.preview import preview_stream
from smeltery.streaming.quarantine import QuarantineIngestion
from smeltery.streaming.specs import stream_spec
from smeltery.streaming.tables import StreamTable
from tests.support import assert_rows_equal, to_multiset, create_df, rows_of, settings

PAYLOAD = Payload("n bigint")


class FileBackedTopic:
    """A topic backed by a folder. Each `send` adds a message file dated `day` in March 2025."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.source = MessageFiles(str(folder), files_per_batch=1)

    def send(self, *bodies, day=1, topic="t"):
        enqueued_at = datetime(2025, 3, day, 23, tzinfo=UTC)
        path = self.folder / f"from-{self.sent}"
        values = [
            json.dumps(body).encode() if isinstance(body, dict) else body
            for body in bodies
        ]
        rows = [
            (b"k", value, topic, 0, self.sent + i, enqueued_at, 0)
            for i, value in enumerate(values)
        ]
        create_df(self.spark, MESSAGE_SCHEMA, *rows).coalesce(1).write.parquet(
            str(path)
        )
        self.sent += len(rows)
        return next(path.glob("*.parquet"))

    def stream(self):
        return self.source.stream(self.spark)


@pytest.fixture
def topic(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path)


@pytest.fixture
def ingestion(home, topic):
    expectations = {"big": "parsed_records.n > 1"}
    return Ingestion(
        topic.source, PAYLOAD.to_bronze, bronze_table(home, "t"), expectations
    )


@pytest.fixture
def break_off(monkeypatch):
    """Return a helper that runs a streaming job and fails it after its first call to a method."""

    def run_with_failure(job, target, method_name):
        original = getattr(target, method_name)

        def call_then_fail(*args, **kwargs):
            original(*args, **kwargs)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(target, method_name, call_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job()

    return run_with_failure


def collect_offsets(df):
    return sorted(row.msg_offset for row in df.select("msg_offset").collect())


def list_data_files(table):
    return sorted(Path(uri.removeprefix("file:")) for uri in table.read().inputFiles())


def test_partially_written_batch_is_completed_and_counted_once(
    topic, ingestion, break_off
):
    topic.send({"n": 1}, {"n": 2})
    first_run_rows = rows_of(ingestion.run())
    topic.send({"n": 3}, day=2)
    topic.send(b"{", day=3)
    ingestion = replace(ingestion, source=replace(topic.source, files_per_batch=2))
    break_off(ingestion.run, StreamTable, "append")
    list_data_files(ingestion.table)[-1].unlink()
    partial_rows = rows_of(ingestion.table.read())
    for _ in range(2):
        assert collect_offsets(ingestion.run()) == [0, 1, 2, 3]
    assert first_run_rows < partial_rows < rows_of(ingestion.table.read())
    assert_rows_equal(ingestion.batch_counts(), (0, "big", 1, 1), (1, "big", 1, 1))


def test_batch_replay_after_counts_are_written_is_idempotent(topic, ingestion):
    topic.send({"n": 1}, {"n": 2}, None)
    with pytest.raises(StreamingQueryException):
        ingestion.run(after_batch=lambda batch_id: 1 / 0)
    assert collect_offsets(ingestion.run()) == [0, 1, 2]
    assert_rows_equal(ingestion.expectation_totals(), ("big", 1, 2))


def test_orphaned_staging_files_are_not_committed(topic, ingestion):
    topic.send({"n": 1})
    ingestion.run()
    [file] = list_data_files(ingestion.table)
    staging_dir = (
        file.parents[1]
        / "_temporary/0/task_202503010000_0001_m_000000"
        / file.parent.name
    )
    staging_dir.mkdir(parents=True)
    copyfile(file, staging_dir / "part-left.parquet")
    topic.send({"n": 2})
    assert collect_offsets(ingestion.run()) == [0, 1]


def test_table_dropped_from_catalog_is_reregistered(home, topic, ingestion):
    topic.send({"n": 1})
    ingestion.run()
    home.spark.sql(f"DROP TABLE {home.qualify('t')}")
    topic.send({"n": 2}, day=2)
    assert collect_offsets(ingestion.run()) == [0, 1]


def test_empty_topic_creates_empty_table_with_metadata(home, topic):
    ingestion = create_weather_ingestion(home, str(topic.folder))
    assert ingestion.run().count() == 0
    assert (
        home.spark.catalog.getTable(home.qualify("iot_raw")).description
        == "Raw IOT Events"
    )
    assert ingestion.table.stored_properties()["quality"] == "bronze"
    assert (
        "Wind Speed" in ingestion.table.read().schema["parsed_records"].dataType.names
    )
    assert_rows_equal(
        ingestion.expectation_totals(),
        *[(name, 0, 0) for name in ingestion.expectations],
    )


def test_start_position_applies_only_to_first_run(home, topic, ingestion):
    from_latest = replace(ingestion, source=replace(topic.source, start="latest"))
    new_ingestion = replace(from_latest, table=bronze_table(home, "newcomer"))
    topic.send({"n": 1})
    topic.send({"n": 1})
    assert collect_offsets(new_ingestion.run()) == [] and collect_offsets(
        ingestion.run()
    ) == [0, 1]
    topic.send({"n": 2})
    assert collect_offsets(new_ingestion.run()) == [2] and collect_offsets(
        from_latest.run()
    ) == [0, 1, 2]


def test_schema_evolution_adds_fields_but_rejects_type_changes(topic, ingestion):
    topic.send({"n": 1, "new": "unread"})
    ingestion.run()
    topic.send({"n": 2, "new": "read"})
    evolved_df = replace(
        ingestion, parse=Payload("new string, n bigint").to_bronze
    ).run()
    assert_rows_equal(evolved_df.select("parsed_records.*"), (1, None), (2, "read"))
    assert ingestion.table.stored_properties() == ingestion.table.properties
    with pytest.raises(SchemaError):
        replace(ingestion, parse=Payload("n string").to_bronze).run()


def test_stored_table_property_controls_full_refresh(home, topic, ingestion):
    expired_file = topic.send({"n": 1})
    topic.send({"n": 2})
    rows_before = rows_of(ingestion.run())
    expired_file.unlink()
    with pytest.raises(WriteRejectedError):
        bronze_table(home, "t", reset_allowed=True).full_refresh()
    assert rows_of(ingestion.run()) == rows_before

    reset_property = "pipelines.reset.allowed = true"
    home.spark.sql(
        f"ALTER TABLE {home.qualify('t')} SET TBLPROPERTIES ({reset_property})"
    )
    ingestion.table.full_refresh()
    assert collect_offsets(ingestion.table.read()) == [] and collect_offsets(
        ingestion.run()
    ) == [1]
    assert_rows_equal(ingestion.expectation_totals(), ("big", 1, 0))


def test_rejects_writes_to_table_not_owned_by_stream(home, ingestion):
    home.save(home.spark.range(3), "t")
    for operation in (ingestion.run, ingestion.table.full_refresh):
        with pytest.raises(WriteRejectedError):
            operation()
    assert home.read("t").count() == 3


def test_backfill_overwrites_only_requested_dates(topic, ingestion):
    files = [topic.send({"n": day, "old": 0}, day=day) for day in (1, 2, 3)]
    replace(ingestion, parse=Payload("old bigint").to_bronze, expectations={}).run()
    record_ids = dict(
        ingestion.table.read().select("msg_offset", "etl_rec_uuid").collect()
    )
    for _ in range(2):
        ingestion.backfill(date(2025, 3, 2), date(2025, 3, 2))
        rows = ingestion.table.read().orderBy("msg_offset").collect()
        assert [row.parsed_records.n for row in rows] == [None, 2, None]
        id_unchanged = [row.etl_rec_uuid == record_ids[row.msg_offset] for row in rows]
        assert id_unchanged == [True, False, True]
    files[0].unlink()
    topic.send({"n": 4}, day=3)
    for day in (date(2025, 3, 1), date(2025, 3, 3)):
        with pytest.raises(WriteRejectedError):
            ingestion.backfill(day, day)
    assert collect_offsets(ingestion.run()) == [0, 1, 2, 3]


def test_read_date_range_prunes_partitions(topic, ingestion):
    topic.send({"n": 1}, day=1)
    topic.send({"n": 2}, day=2)
    ingestion.run()
    list_data_files(ingestion.table)[0].write_bytes(b"damaged for the test")
    assert collect_offsets(
        read_date_range(ingestion.table, date(2025, 3, 2), date(2025, 3, 9))
    ) == [1]


def test_failure_between_clean_and_quarantine_writes_loses_no_data(
    home, topic, break_off
):
    clean = bronze_table(home, "clean")
    quarantine = bronze_table(home, "bad")
    topic.send({"n": 1, "more": 2}, b" ", b"\xff", {"n": "1"})
    topic.send({"n": 1}, None, topic=None)
    quarantine_ingestion = QuarantineIngestion(topic.source, PAYLOAD, clean, quarantine)
    break_off(quarantine_ingestion.run, StreamTable, "append")
    quarantine_ingestion.run()
    assert collect_offsets(clean.read()) == [0]
    assert_rows_equal(
        quarantine.read().select("msg_key", "msg_value", "reason"),
        (b"k", b" ", "blank"),
        (b"k", b"\xff", "broken"),
        (b"k", b'{"n": "1"}', "mistyped"),
        (b"k", b'{"n": 1}', "no_topic"),
        (b"k", None, "blank"),
    )


def test_release_appends_repaired_messages_once_and_preserves_quarantine(home, topic):
    clean = bronze_table(home, "clean")
    quarantine = bronze_table(home, "bad")
    topic.send(
        {"n": 1}, {"n": "2"}, {"n": "03"}, {"n": "4.5"}, b'{"n":"5","s":"\xff"}', None
    )
    quarantine_ingestion = QuarantineIngestion(topic.source, PAYLOAD, clean, quarantine)
    quarantine_ingestion.run()
    for _ in range(2):
        quarantine_ingestion.release(PAYLOAD.unquote_numbers)
    assert_rows_equal(clean.read().select("parsed_records.n"), (1,), (2,))
    assert collect_offsets(quarantine.read()) == [1, 2, 3, 4, 5]


def test_deduplicates_readings_across_batches_and_restarts(home, topic, break_off):
    bodies = [
        {"device_id": 1, "timestamp": event_ms}
        for event_ms in (1_741_000_000_000, -1, 2**62)
    ]
    topic.send(*bodies, bodies[0], {"device_id": 1})
    first_run = partial(readings.track_distinct_readings, home, topic.stream())
    break_off(first_run, StreamTable, "append_missing")
    topic.send(*bodies, {**bodies[0], "undeclared": 1}, day=28)
    readings_df = readings.track_distinct_readings(home, topic.stream())
    assert_rows_equal(
        readings_df.select("event_ms"), *[(1_741_000_000_000,)] * 2, (-1,), (2**62,)
    )
    assert {"cn", "latitude", "scale"} < set(home.read("sensor_readings").columns)


def test_late_reading_does_not_overwrite_newer_reading(home, topic, break_off):
    topic.send(
        {"device_id": 1, "timestamp": 9, "lcd": "red"}, {"device_id": 1, "timestamp": 9}
    )
    break_off(
        lambda: readings.track_devices(home, topic.stream()), MergeTarget, "merge"
    )
    topic.send(
        {"device_id": 1, "timestamp": 8, "lcd": "red"},
        {"device_id": 1, "timestamp": 2**62},
    )
    assert_rows_equal(
        readings.track_devices(home, topic.stream()), (1, 9, 0, 1, None, None, None, 3)
    )
    assert (
        home.spark.read.parquet(f"{home.location}/sensor_devices/delta-*").count() == 2
    )


def test_late_reading_updates_hourly_aggregate(home, topic, break_off):
    assert readings.track_hours(home, topic.stream()).count() == 0
    recent_reading = {"timestamp": 1_741_000_000_000, "cca3": "XAK"}
    topic.send({"timestamp": 1, "c02_level": 2**62}, recent_reading)
    break_off(lambda: readings.track_hours(home, topic.stream()), MergeTarget, "merge")
    topic.send(
        {"timestamp": 3_599_999, "c02_level": 2**62, "battery_level": 4},
        {"timestamp": -1},
    )
    hourly_df = readings.track_hours(home, topic.stream())
    assert_rows_equal(
        hourly_df.withColumn("hour_start", unix_seconds("hour_start")),
        (0, None, 3, 2.0**62, 2**62, 4),
        (1_740_999_600, "XAK", 1, None, None, None),
    )


def test_daily_device_count_is_distinct_across_batches(home, topic):
    topic.send({"device_id": 1}, {"device_id": 2})
    topic.send({"device_id": 2}, {"device_id": 3})
    topic.send(b"", day=2)
    daily_df = readings.track_daily_devices(home, topic.stream())
    assert_rows_equal(daily_df, (date(2025, 3, 1), 4, 3), (date(2025, 3, 2), 1, 0))


def test_preview_stops_at_row_limit_and_cleans_up(spark, topic):
    for _ in range(3):
        topic.send({"n": 1}, {"n": 2})
    state_before = get_shared_folder(spark).names(), spark.catalog.listTables()
    assert collect_offsets(preview_stream(topic.stream(), 3)) == [0, 1, 2]
    assert to_multiset(preview_stream(topic.stream(), 10)) == to_multiset(
        topic.source.read(spark)
    )
    assert (
        get_shared_folder(spark).names(),
        spark.catalog.listTables(),
    ) == state_before
    assert not spark.streams.active


def test_stream_spec_loads_each_file_once(home, topic):
    spec = Spec(
        FileSource(str(topic.folder), schema=MESSAGE_SCHEMA),
        TableTarget("t", mode="append"),
        [Filter("msg_offset > 0"), Select(["topic"])],
    )

    def run(spec):
        return stream_spec(home.spark, spec, home.catalog, home.schema)

    with pytest.raises(SpecError, match="step 1 .dedupe. cannot run on a stream"):
        run(replace(spec, steps=[KeepLatest(["topic"], ["msg_offset"])]))
    assert not home.has("t")
    topic.send(b"", b"")
    assert run(spec).count() == 1
    topic.send(b"", b"")
    assert [run(spec).count(), run(spec).count()] == [3, 3]


def test_creates_broker_topic_from_config(spark):
    # The server and credentials are dummy test values.
    auth_options = {"kafka.sasl.jaas.config": "not-a-real-login"}
    config = {
        "servers": "broker.invalid:9093",
        "topic": "t",
        "start": "latest",
        "options": auth_options,
    }
    source = create_message_source({"broker": config})
    expected = {
        "subscribe": "t",
        "startingOffsets": "latest",
        "failOnDataLoss": False,
        **auth_options,
    }
    assert expected.items() <= source.connector_options().items()
    assert "not-a-real-login" not in repr(source)
    kafka_columns = [
        "timestampType",
        "timestamp",
        "offset",
        "partition",
        "topic",
        "value",
        "key",
    ]
    renamed_df = rename_broker_columns(
        spark.range(1).select([lit(c).alias(c) for c in kafka_columns])
    )
    assert renamed_df.columns == create_df(spark, MESSAGE_SCHEMA).columns
    assert_rows_equal(renamed_df, tuple(reversed(kafka_columns)))


def test_broker_auth_uses_tls_and_omits_password_from_repr():
    # The server and credentials are dummy test values.
    source = BrokerTopic(
        "broker.invalid:9093", "t", username="$me", password='not"real'
    )
    options = source.connector_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="$me" password="not\"real";'
    )
    assert "real" not in repr(source)


@pytest.mark.parametrize(
    "config",
    [
        {},
        {"queue": {}},
        {"files": {}},
        {"files": {"path": "p", "start": "now"}},
        {"broker": {"servers": "s", "topic": "t", "username": "me"}},
    ],
)
def test_rejects_invalid_message_source_config(config):
    with pytest.raises(SourceError):
        create_message_source(config)


def test_reset_protection_survives_interrupted_schema_evolution(
    home, topic, ingestion, monkeypatch
):
    ingestion = replace(ingestion, table=bronze_table(home, "t", reset_allowed=True))
    topic.send({"n": 1})
    ingestion.run()
    reset_property = "pipelines.reset.allowed = false"
    home.spark.sql(
        f"ALTER TABLE {home.qualify('t')} SET TBLPROPERTIES ({reset_property})"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StreamTable, "_register", lambda *args: 1 / 0)
        replace(ingestion, parse=Payload("n bigint, new string").to_bronze).run()
    with pytest.raises(WriteRejectedError):
        ingestion.full_refresh()


@pytest.mark.parametrize("lacking", ["msg_value", "msg_offset"])
def test_missing_envelope_column_fails_without_writing_rows(
    spark, topic, ingestion, lacking
):
    message = (None, b"{}", "t", 0, 0, datetime(2025, 3, 1, tzinfo=UTC), 0)
    create_df(spark, MESSAGE_SCHEMA, message).drop(lacking).write.parquet(
        str(topic.folder / "bad")
    )
    with pytest.raises(StreamingQueryException, match="lacks one of"):
        ingestion.run()
    assert collect_offsets(ingestion.table.read()) == []


@pytest.mark.parametrize("moves_before_the_stop", [0, 2])
def test_interrupted_compaction_preserves_rows(
    topic, ingestion, monkeypatch, moves_before_the_stop
):
    for day in (1, 1, 2, 2):
        topic.send({"n": day}, day=day)
    rows = rows_of(ingestion.run())
    files = list_data_files(ingestion.table)
    allowed_moves = iter([StoragePath.move_to] * moves_before_the_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            StoragePath, "move_to", lambda *paths: next(allowed_moves)(*paths)
        )
        ingestion.table.compact("eh_enqueued_date < '2025-03-02'")
    assert rows_of(ingestion.table.read()) == rows
    ingestion.table.compact("eh_enqueued_date < '2025-03-02'")
    assert (
        rows_of(ingestion.run()) == rows
        and list_data_files(ingestion.table)[1:] == files[2:]
    )


def test_batch_spanning_many_partitions_limits_file_count(home):
    table = StreamTable(home, "t", ["id"], "day")
    batch_df = (
        home.spark.range(5_000).withColumn("day", col("id") % 20).repartition("id")
    )
    table.prepare(batch_df.schema)
    with settings(
        home.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.append_missing(batch_df, is_replay=False)
    assert table.read().count() == 5_000 and len(list_data_files(table)) <= 20 + 8
