"""Tests for the CLI, run in the shared test Spark session. All rows and messages are synthetic."""

from datetime import UTC, datetime

import pytest
import yaml

from smeltery.cli import main
from smeltery.sources.messages import MESSAGE_SCHEMA
from tests.support import assert_rows_equal, create_df

SPEC = {
    "name": "numbers",
    "source": {"file": {"path": "${raw}", "schema": "id bigint"}},
    "transform": [{"type": "filter", "condition": "id > 0"}],
    "target": {"mode": "append"},
}
INGESTION_SPEC = {
    "source": {"files": {"path": "${topic}"}},
    "payload": {"declared": "n bigint", "clock": "n"},
    "table": {"name": "messages"},
    "expectations": {"sound": "body_kind = 'sound'"},
    "rescue": True,
}


@pytest.fixture
def run(home, capsys):
    """Provide a CLI runner that targets the `home` schema and returns the exit code and output."""

    def run_cli(*args):
        exit_code = main([*map(str, args), "--schema", home.schema])
        return exit_code, "".join(capsys.readouterr())

    return run_cli


@pytest.fixture
def raw(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "raw"))
    return f"--var=raw={tmp_path}/raw"


def test_load_reports_rows_and_expectations(run, raw, tmp_path):
    (tmp_path / "a.spec.yaml").write_text(
        yaml.dump({**SPEC, "expectations": {"one": "id = 1"}})
    )
    output = "wrote 2 rows to numbers\none: 1 passed, 1 failed\n"
    assert run("load", tmp_path, "a", raw, "--layer=") == (0, output)
    exit_code, output = run("load", tmp_path, "a")
    assert exit_code == 1 and "no value is given for the variable 'raw'" in output


def test_load_all_fails_if_any_spec_fails(run, raw, tmp_path):
    (tmp_path / "a.spec.yaml").write_text("name: [")
    (tmp_path / "b.spec.yaml").write_text(yaml.dump(SPEC))
    exit_code, output = run(
        "load-all", tmp_path, raw, "--run-id=2025-03-01T02:00+00:00"
    )
    assert exit_code == 1 and output.startswith("a: invalid\nb: loaded, 2 rows\n")


def test_watch_loads_each_file_once(home, run, raw, tmp_path):
    (tmp_path / "a.spec.yaml").write_text(yaml.dump(SPEC))
    assert [run("watch", tmp_path, "a", raw)[0] for _ in range(2)] == [0, 0]
    assert_rows_equal(home.read("numbers_bronze"), (1,), (2,))


def test_ingest_applies_spec_and_rejects_full_refresh_of_protected_table(
    home, run, tmp_path, monkeypatch
):
    timestamp = datetime(2025, 3, 1, tzinfo=UTC)
    spec_path = tmp_path / "topic.yaml"
    rows = [
        (None, body, "t", 0, i, timestamp, 0)
        for i, body in enumerate([b'{"n":1,"x":2}', b"{"])
    ]
    create_df(home.spark, MESSAGE_SCHEMA, *rows).write.parquet(str(tmp_path / "topic"))
    spec_path.write_text(yaml.dump(INGESTION_SPEC))
    monkeypatch.setenv("topic", str(tmp_path / "topic"))
    assert run("ingest", spec_path) == (
        0,
        "messages is up to date\nsound: 1 passed, 1 failed\n",
    )
    exit_code, output = run("ingest", spec_path, "--full-refresh")
    assert exit_code == 1 and "may not be reset" in output
    assert_rows_equal(
        home.read("messages").select("_rescued_data"), ('{"x":2}',), (None,)
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"source": {"queue": {}}}, "source: a message source is either"),
        ({"payload": {"declared": "n nonsense"}}, "payload: not a valid schema"),
        (
            {"payload": {"declared": "n string", "clock": "n"}},
            "not a declared bigint field",
        ),
        ({"table": {"title": "t"}}, "table: unknown key title"),
        ({"expectations": {"bad": "absent > 1"}}, "expectations"),
    ],
)
def test_invalid_ingestion_spec_creates_no_table(home, run, tmp_path, change, message):
    (tmp_path / "_topic.yaml").write_text(yaml.dump({**INGESTION_SPEC, **change}))
    exit_code, output = run(
        "ingest", tmp_path / "_topic.yaml", f"--var=topic={tmp_path}"
    )
    assert exit_code == 1 and message in output and not home.has("messages")


def test_trained_model_scores_table(home, run):
    home.save(
        home.spark.range(200).selectExpr("id", "id % 2 AS x", "string(x) AS kind"), "t"
    )
    table_name = home.qualify("t")
    column_args = ["--features=x", "--label=kind", "--identity=id"]
    exit_code, output = run(
        "train", table_name, "--experiment=e", "--model=m", *column_args
    )
    assert exit_code == 0 and output.endswith(".m version 1 with accuracy 1.0\n")
    assert run("score", table_name, "--model=m", "--into=scored")[0] == 0
    assert (
        home.read("scored").filter("prediction = kind AND model_version = 1").count()
        == 200
    )


def test_preview_shows_rows_and_fails_on_missing_table(home, run):
    home.save(home.spark.range(7, 8), "t")
    assert "|  7|" in run("preview", home.qualify("t"))[1]
    assert run("preview", "absent")[0] == 1
