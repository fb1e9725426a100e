"""Run the README examples verbatim."""

import re
from pathlib import Path

import pytest

from smeltery.plans.runner import run_named_spec
from smeltery.plans.spec_files import SpecFolder
from smeltery.streaming.ingestion_files import load_ingestion
from tests.workbook_files import build_workbook

README = (Path(__file__).parents[1] / "README.md").read_text()


def extract_code_blocks(language):
    return re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize(
    "code", extract_code_blocks("python"), ids=lambda code: code.split()[1]
)
def test_python_example_runs(home, data_dir, tmp_path, code):
    (tmp_path / "staff.xlsx").write_bytes(
        build_workbook(["EEID", "Bonus %"], ["E1", 0.1])
    )
    example_globals = {
        "spark": home.spark,
        "catalog": home.catalog,
        "schema": home.schema,
    }
    exec(code, {**example_globals, "raw": data_dir, "workbook_folder": str(tmp_path)})


def test_example_spec_loads_table(home, data_dir, tmp_path):
    (tmp_path / "sales.spec.yaml").write_text(extract_code_blocks("yaml")[0])
    specs = SpecFolder(home.spark, str(tmp_path), {"raw": data_dir})
    result = run_named_spec(specs, home.catalog, home.schema, "sales")
    assert home.read("sales_bronze").count() == result.rows_written > 0


def test_example_ingestion_config_is_valid(home, tmp_path):
    config_path = tmp_path / "sensors.ingest.yaml"
    config_path.write_text(extract_code_blocks("yaml")[1])
    # The broker address and password are dummy test values.
    variables = {"servers": "broker.invalid:9093", "password": "not real"}
    assert (
        load_ingestion(home, str(config_path), variables).source.password == "not real"
    )
