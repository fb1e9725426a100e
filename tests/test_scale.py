"""Check that query plans scale: no task skew, no single-partition stages, and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from smeltery.operators.dedupe import keep_latest, deduplicate
from smeltery.operators.gaps import find_offset_gaps
from smeltery.operators.joins import join_dimension, find_unmatched_facts
from smeltery.operators.limit import take_rows
from smeltery.plans.runner import build_spec_dataframe
from smeltery.plans.spec import Spec, TableTarget
from smeltery.plans.steps import Filter, KeepLatest, Select
from smeltery.sources.files import FileSource
from smeltery.storage import materialize
from tests.support import LARGE_SCALE_CONF, get_executed_plan, rows_of, settings

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def skewed_path(spark, tmp_path_factory):
    """Write 16 Parquet files in which a third of the rows share the same key and time."""
    path = str(tmp_path_factory.mktemp("skewed") / "two words")
    columns = [
        "id",
        "if(id % 3 = 0, -1, id) AS key",
        "7 AS time",
        "md5(string(id)) AS text",
    ]
    spark.range(0, NUM_ROWS, 1, 16).selectExpr(*columns).write.parquet(path)
    return path


@pytest.fixture
def skewed(spark, skewed_path):
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.read.parquet(skewed_path)


def largest_task_share(df):
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / NUM_ROWS


def test_keep_latest_distributes_hot_key_ties_across_partitions(skewed):
    latest_df = keep_latest(skewed, ["key"], ["time"])
    assert latest_df.count() == NUM_ROWS and largest_task_share(latest_df) < 0.1


def test_deduplicate_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(deduplicate(skewed, ["key"]).drop("text"))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 1, Partial", plan
    )
    assert "text" not in plan


def test_join_dimension_distributes_hot_key_across_partitions(spark, skewed):
    dimension_df = materialize(spark.range(-1, NUM_ROWS).toDF("item"), "items")
    assert largest_task_share(join_dimension(skewed, dimension_df, "key", "item")) < 0.1


def test_find_unmatched_facts_uses_skew_join_even_before_aggregation(spark, skewed):
    dimension_df = materialize(spark.range(NUM_ROWS).toDF("item"), "items")
    unmatched_counts_df = (
        find_unmatched_facts(skewed, dimension_df, "key", "item")
        .groupBy("key")
        .agg(F.count("text"))
    )
    assert "skew=true" in get_executed_plan(unmatched_counts_df)
    assert unmatched_counts_df.collect() == [(-1, NUM_ROWS // 3)]


def test_filter_after_keep_latest_is_pushed_down_to_wide_scan_only(spark, skewed_path):
    steps = [KeepLatest(["key"], ["time"]), Select(drop=["text"]), Filter("id > 59990")]
    plan = get_executed_plan(
        build_spec_dataframe(
            spark, Spec(FileSource(skewed_path), TableTarget("t"), steps)
        )
    )
    scans = dict(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: struct<(.*?)>", plan)
    )
    assert scans == {
        "IsNotNull(id), GreaterThan(id,59990)": "id:bigint,key:bigint,time:int",
        "": "key:bigint,time:int",
    }


def test_find_offset_gaps_scans_once_and_avoids_single_partition(skewed):
    columns = ["0 AS msg_partition", "id * 100 AS msg_offset", "time AS msg_timestamp"]
    gaps_df = find_offset_gaps(skewed.selectExpr(*columns))
    final_plan = get_executed_plan(gaps_df).partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("Exchange")) == (1, 3)
    assert gaps_df.count() == NUM_ROWS - 1 and largest_task_share(gaps_df) < 0.1


@pytest.mark.parametrize(
    "count", [0, 1, NUM_ROWS // 16, 31_234, NUM_ROWS, NUM_ROWS + 1]
)
def test_take_rows_is_exact_and_deterministic(skewed, count):
    limited_rows = rows_of(take_rows(skewed, count).select("id"))
    assert len(limited_rows) == limited_rows.total() == min(count, NUM_ROWS)
    assert limited_rows == rows_of(take_rows(skewed, count).select("id"))


def test_take_rows_avoids_shuffle(skewed):
    limited_df = take_rows(skewed, NUM_ROWS // 2)
    assert (
        "Exchange" not in get_executed_plan(limited_df)
        and largest_task_share(limited_df) < 0.2
    )
