import os
from pathlib import Path
from shutil import copyfile

import duckdb
import pytest
from pyarrow import parquet

from smeltery.catalog import Namespace
from smeltery.session import get_session
from tests.odd_rows import RAW_TABLE_GENERATORS, generate_edge_case_rows

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    return get_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Disable the C2 JIT compiler: its overhead never pays off on thousands of tiny plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "3g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Use a large, fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Australia/Eucla",
        }
    )


@pytest.fixture
def home(spark):
    return Namespace.fresh(spark, "test")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Create the job input tables, each a directory with a sample file and an edge-case file.

    Set TEST_DATASET to use a different sample dataset.
    """
    samples_dir = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_DATASET", "sf0.01"
    )
    root_dir = tmp_path_factory.mktemp("tables")
    for table in RAW_TABLE_GENERATORS:
        table_dir = root_dir / f"{table}.parquet"
        table_dir.mkdir()
        sample_file = copyfile(
            samples_dir / table_dir.name, table_dir / "sample.parquet"
        )
        parquet.write_table(
            generate_edge_case_rows(table, parquet.read_schema(sample_file)),
            table_dir / "odd.parquet",
        )
    return str(root_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for each raw table."""
    with duckdb.connect() as connection:
        for table in RAW_TABLE_GENERATORS:
            connection.read_parquet(f"{data_dir}/{table}.parquet/*").create_view(table)
        yield connection
