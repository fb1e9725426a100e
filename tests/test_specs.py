from dataclasses import replace

import pytest
import yaml
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros

from smeltery.catalog import check_row_count, data_dictionary
from smeltery.errors import LoadWarning, SourceError, SpecError, WriteRejectedError
from smeltery.plans.folder_run import run_folder
from smeltery.plans.runner import run_named_spec, run_spec
from smeltery.plans.spec import FolderTarget, Spec, TableTarget
from smeltery.plans.spec_files import SpecFolder, parse_spec
from smeltery.plans.steps import Filter, KeepLatest, KeepOne, Select
from smeltery.sources.files import FileSource, TableSource
from smeltery.storage import get_shared_folder
from tests.support import assert_rows_equal, create_df

SCHEMA = "key string, time int, size int"
ROWS = [
    ("a", 1, 90),
    ("a", 2, 10),
    ("longer", 1, 80),
    ("longer", 1, 80),
    (None, None, None),
]
SPEC_DOCUMENT = {
    "name": "lines",
    "source": {"file": {"format": "parquet", "path": "${raw}/*"}},
    "target": {"mode": "overwrite"},
}
LATEST = KeepLatest(["key"], ["time"])
LARGE = Filter("size > 50")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("specs") / "raw")
    create_df(spark, SCHEMA, *ROWS).write.parquet(path)
    return path


@pytest.fixture
def load(home, raw):
    def run_load(*steps, count_steps=False, **overrides):
        spec = replace(
            Spec(FileSource(raw), TableTarget("t", mode="overwrite"), steps),
            **overrides,
        )
        return run_spec(home.spark, spec, home.catalog, home.schema, count_steps)

    return run_load


def test_parse_spec_accepts_flat_or_nested_document():
    steps = [
        {"type": "dedupe", "method": "rank", "columns": ["key"], "order": ["time"]},
        {"type": "dedupe", "method": "dropDuplicates", "columns": ["key"]},
        {"type": "select"},
        {"type": "filter", "condition": "size > 50"},
    ]
    flat_document = {**SPEC_DOCUMENT, "transform": steps}
    for document in (flat_document, {"spec": flat_document}):
        assert parse_spec(document, variables={"raw": "/in"}, layer="bronze") == Spec(
            FileSource("/in/*"),
            TableTarget("lines", "bronze", mode="overwrite"),
            [LATEST, KeepOne(["key"]), Select(), LARGE],
        )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"source": {"queue": {}}}, "source: expected exactly one of"),
        ({"source": {"file": {"format": "csv"}}}, "missing key path"),
        ({"source": {"file": {"path": "${other}"}}}, "variable 'other'"),
        ({"source": {"uploads": {"format": "pdf", "stored_in": {}}}}, "excel only"),
        ({"target": {"mode": "replace"}}, "unknown save mode"),
        ({"transforms": []}, "unknown key transforms"),
        ({"transform": "select"}, "a list of steps"),
        (
            {"transform": [{"type": "select"}, {"type": "polish"}]},
            "step 2: unknown type 'polish'",
        ),
        (
            {"transform": [{"type": "dedupe", "method": "luck"}]},
            "unknown dedupe method",
        ),
        (
            {"transform": [dict(type="dedupe", method="rank", columns=["a"])]},
            "order must name",
        ),
        (
            {"transform": [dict(type="dedupe", method="dropDuplicates", columns=[])]},
            "at least",
        ),
        ({"transform": [{"type": "select", "columns": "a"}]}, "a list of column names"),
        ({"transform": [{"type": "filter", "condition": " "}]}, "SQL text"),
    ],
)
def test_malformed_spec_is_rejected_without_spark_session(change, message):
    with pytest.raises(SpecError, match=message):
        parse_spec({**SPEC_DOCUMENT, **change}, variables={"raw": "/in"})


def test_steps_run_in_declared_order(load):
    assert_rows_equal(load(LATEST, LARGE).read(), *ROWS[2:4])
    assert_rows_equal(load(LARGE, LATEST).read(), ROWS[0], *ROWS[2:4])


def test_select_projects_then_drops_then_renames(spark):
    df = create_df(spark, "a int, b int, r struct<`x y`: int, z: int>", (1, 2, (3, 4)))
    selected_df = Select(
        ["r.x y", "b", "a", "r"], ["b", "absent", "r.z"], {"x y": "x"}
    )(df)
    assert selected_df.columns == ["x", "a", "r"]
    assert_rows_equal(selected_df, (3, 1, (3,)))


@pytest.mark.parametrize(
    "steps",
    [
        [Select(["absent"])],
        [Select(["size + 1"])],
        [Filter("size >")],
        [Filter("absent > 1")],
        [KeepOne(["absent"])],
        [KeepLatest(["key"], ["absent"])],
        [Select(drop=["size"]), LARGE],
    ],
)
def test_invalid_step_is_reported_and_nothing_is_written(home, load, steps):
    with pytest.raises(SpecError, match=f"step {len(steps)}"):
        load(*steps)
    assert not home.has("t")


def test_ordering_by_only_key_columns_warns_and_keeps_all_rows(load):
    with pytest.warns(LoadWarning, match="all rows tie"):
        assert_rows_equal(load(KeepLatest(["key", "time"], ["time"])).read(), *ROWS)


def test_nondeterministic_custom_step_is_evaluated_once(load):
    def add_random_uuid(df):
        return df.withColumn("lot", expr("reflect('java.util.UUID', 'randomUUID')"))

    result_df = load(add_random_uuid, KeepLatest(["key"], ["lot"])).read()
    assert_rows_equal(result_df.select("key"), ("a",), ("longer",), (None,))


def test_unreadable_sources_raise_descriptive_errors(load, raw, tmp_path):
    for source, message in [
        (FileSource(f"{raw}/nothing_*"), "no parquet file matches"),
        (FileSource(str(tmp_path)), "no parquet file matches"),
        (FileSource(raw, "papyrus"), "unknown file format 'papyrus'"),
        (TableSource("absent"), "cannot read table absent"),
    ]:
        with pytest.raises(SourceError, match=message):
            load(source=source)


def test_char_columns_are_padded_but_never_truncated(home, load):
    for _ in range(2):
        with pytest.warns(LoadWarning, match=r"kept whole in t: key \(2\)"):
            result = load(schema="key char(3) COMMENT 'the key'")
        assert_rows_equal(result.read(), *[("a  ",), ("longer",)] * 2, (None,))
    assert_rows_equal(data_dictionary(home, "t"), ("t", "key", 1, "char(3)", True, 1))


def test_expectations_count_null_as_violation_without_dropping_rows(load):
    result = load(expectations={"is large": "size > 50", "has_key": "key IS NOT NULL"})
    assert result.expectations == [("is large", 3, 2), ("has_key", 4, 1)]
    assert result.rows_written == result.read().count() == 5
    with pytest.raises(SpecError, match="expectations"):
        load(expectations={"bad": "absent > 1"})


def test_reports_metrics_for_every_step(load):
    assert load(
        Select(), LATEST, LARGE, schema="key string", count_steps=True
    ).steps == [
        (1, "read", 5, 5, 3),
        (2, "select", 5, 5, 3),
        (3, "dedupe", 5, 4, 3),
        (4, "filter", 4, 2, 3),
        (5, "conform", 2, 2, 1),
    ]


@pytest.mark.parametrize("condition", ["size > 1000", "false"])
def test_reports_step_row_counts_for_empty_results(load, condition):
    for steps, expected_counts in [
        ([Filter(condition), LATEST, LARGE], [5, 0, 0, 0]),
        ([LATEST, Filter(condition)], [5, 4, 0]),
    ]:
        assert [
            step.rows_out for step in load(*steps, count_steps=True).steps
        ] == expected_counts


@pytest.mark.parametrize("in_catalog", [True, False])
def test_save_modes(load, tmp_path, in_catalog):
    def write(mode):
        target = TableTarget("t") if in_catalog else FolderTarget(str(tmp_path / "out"))
        result = load(target=replace(target, mode=mode))
        return result.rows_written, result.read().count()

    assert [write("ignore"), write("append"), write("ignore")] == [
        (5, 5),
        (5, 10),
        (None, 10),
    ]
    with pytest.raises(WriteRejectedError):
        write("errorifexists")
    assert write("overwrite") == (5, 5)


@pytest.mark.parametrize("pattern", ["in/a", "in/a/*.parquet", "i*/*"])
def test_rejects_overwriting_source_folder(spark, load, tmp_path, pattern):
    spark.range(3).write.parquet(str(tmp_path / "in/a"))
    source = FileSource(str(tmp_path / pattern))
    for folder in ("in", "in/a"):
        with pytest.raises(SpecError, match="would destroy"):
            load(
                source=source,
                target=FolderTarget(f"file:{tmp_path}/{folder}", mode="overwrite"),
            )
    safe_target = FolderTarget(str(tmp_path / "out"), mode="overwrite")
    assert load(source=source, target=safe_target).rows_written == 3


def test_rejects_overwriting_source_table(home, load):
    load()
    with pytest.raises(WriteRejectedError):
        load(LARGE, source=TableSource(home.qualify("t")))
    assert home.read("t").count() == 5


def test_rejects_append_with_mismatched_columns(home, load):
    load()
    with pytest.raises(WriteRejectedError):
        load(Select(["key"]), target=TableTarget("t", mode="append"))
    assert_rows_equal(
        check_row_count(home.spark, home.qualify("t"), more_than=5), (5, False)
    )


def test_named_spec_reads_schema_file_and_adds_layer_suffix(home, raw, tmp_path):
    (tmp_path / "x.spec.yaml").write_text(yaml.dump(SPEC_DOCUMENT))
    (tmp_path / "x.schema.json").write_text(
        '{"fields": [{"name": "Size", "type": "long"}]}'
    )
    specs = SpecFolder(home.spark, str(tmp_path), {"raw": raw})
    run_named_spec(specs, home.catalog, home.schema, "x")
    assert home.read("lines_bronze").dtypes == [("Size", "bigint")]
    with pytest.raises(SpecError, match="there is no spec"):
        specs.load("y")


def test_run_folder_continues_after_failures_and_resumes(home, raw, tmp_path):
    def write_spec(name, **overrides):
        document = {
            **SPEC_DOCUMENT,
            "name": name,
            "target": {"mode": "append"},
            **overrides,
        }
        (tmp_path / f"{name}.spec.yaml").write_text(yaml.dump(document))

    def run_all_specs(run_id):
        specs = SpecFolder(home.spark, str(tmp_path), {"raw": raw})
        return sorted(run_folder(specs, home.catalog, home.schema, run_id).collect())

    write_spec("a", transform=[{"type": "select"}, {"type": "polish"}])
    write_spec("b", transform=[{"type": "filter", "condition": "1 / (time - 1) > 0"}])
    write_spec("c", transform=[{"type": "filter", "condition": "size > 50"}])
    invalid, failed, loaded = run_all_specs("monday")
    assert (
        invalid[:5] == ("a", "invalid", None, None, None) and "step 2" in invalid.error
    )
    assert (
        failed.status == "failed"
        and not home.has("a_bronze")
        and not home.has("b_bronze")
    )
    assert loaded == ("c", "loaded", "c_bronze", 5, 3, None)

    write_spec("a")
    write_spec("b")
    assert [outcome.rows_written for outcome in run_all_specs("monday")] == [5, 5, 3]
    assert home.read("c_bronze").count() == 3
    run_all_specs("tuesday")
    assert home.read("c_bronze").count() == 6


@pytest.mark.parametrize("partition_by", [[], ["time"]])
@pytest.mark.parametrize("in_catalog", [True, False])
def test_failed_overwrite_preserves_existing_rows(
    home, load, tmp_path, in_catalog, partition_by
):
    target = TableTarget("t") if in_catalog else FolderTarget(str(tmp_path / "out"))
    target = replace(target, mode="overwrite", partition_by=partition_by)
    load(LARGE, target=target, schema="size int, time int")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        load(target=target, schema="size decimal(1,0), time int")
    assert_rows_equal(target.read(home), (90, 1), (80, 1), (80, 1))
    load(Filter("size < 50"), target=target, schema="size int, time int")
    assert_rows_equal(target.read(home), (10, 2))
    assert len(home.spark.catalog.listTables(home.schema)) == in_catalog
    assert in_catalog or home.spark.read.parquet(f"{tmp_path}/*").count() == 1


def test_next_write_completes_overwrite_interrupted_at_table_swap(
    home, load, monkeypatch
):
    load()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(home), "_finish_overwrite", lambda *args: 1 / 0)
        load(LARGE)
    assert load(target=TableTarget("t", mode="ignore")).read().count() == 3


def test_appends_never_truncate_values_exceeding_declared_length(load):
    append_kwargs = {"target": TableTarget("t", mode="append"), "schema": "key char(3)"}
    for run_count in (1, 2):
        with pytest.warns(LoadWarning, match=r"key \(2\)"):
            result = load(**append_kwargs)
        assert_rows_equal(
            result.read(), *[*[("a  ",), ("longer",)] * 2, (None,)] * run_count
        )
    with pytest.raises(WriteRejectedError):
        load(target=append_kwargs["target"])


def test_custom_reader_and_writer_are_each_called_once(home, load):
    calls = []

    def reader():
        calls.append("read")
        return create_df(home.spark, SCHEMA, *ROWS)

    def writer(df, catalog, schema):
        calls.append("write")
        return df.count(), catalog, schema

    assert load(LATEST, LARGE, source=reader, target=writer) == (
        2,
        home.catalog,
        home.schema,
    )
    assert calls == ["read", "write"]
    assert load(source=reader).rows_written == load(target=writer)[0] == 5


def test_orc_round_trip_shifts_timestamp_in_last_second_of_1969(load, tmp_path):
    def select_pre_epoch_timestamp(df):
        return df.limit(1).select(timestamp_micros(lit(-1)).alias("at"))

    result_df = load(
        select_pre_epoch_timestamp,
        target=FolderTarget(str(tmp_path / "o"), format="orc"),
    ).read()
    assert_rows_equal(result_df.select(unix_micros("at")), (999_999,))


def test_load_cleans_up_temp_files(spark, load, raw):
    files_before = get_shared_folder(spark).names()
    result = load(LATEST, source=lambda: spark.read.parquet(raw), count_steps=True)
    assert get_shared_folder(spark).names() == files_before
    assert_rows_equal(result.read(), *ROWS[1:])


def test_dataframe_returned_by_custom_writer_remains_readable(spark, load, raw):
    result_df = load(
        LATEST, source=lambda: spark.read.parquet(raw), target=lambda df, *_: df
    )
    assert_rows_equal(result_df, *ROWS[1:])
