"""Sales jobs: extract order lines, load the latest per item and day, and run quality checks."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from smeltery.catalog import Namespace, data_dictionary
from smeltery.functions.times import julian_to_timestamp
from smeltery.jobs.inputs import bundled_specs, raw_path, read_raw, run_bundled_spec
from smeltery.operators.conform import length_violations
from smeltery.operators.dedupe import find_latest_row_ties
from smeltery.operators.joins import join_dimension, find_unmatched_facts
from smeltery.operators.limit import take_rows
from smeltery.operators.merge import MergeTarget
from smeltery.operators.profile import profile_columns, find_hot_keys
from smeltery.operators.reports import create_report
from smeltery.parallel import run_in_parallel
from smeltery.plans.runner import run_named_spec, run_spec, build_spec_dataframe
from smeltery.plans.spec import FolderTarget, Spec, TableTarget
from smeltery.plans.steps import Custom, Filter, KeepLatest, Select
from smeltery.sources.files import FileSource
from smeltery.storage import materialize
from smeltery.streaming.specs import get_stream_counts, stream_spec

# The three steps of the sales load.
KEEP_LATEST_DAILY_LINES = KeepLatest(
    ["i_item_id", "cs_sold_date_sk"], order=["cs_sold_time_sk"]
)
DROP_UNUSED = Select(
    drop=["cs_item_sk", "i_rec_start_date", "i_item_desc", "i_formulation"]
)
LARGE_QUANTITIES = Filter("cs_quantity > 50")

LINE_SUMMARY = (
    "i_item_id",
    "cs_sold_date_sk",
    "cs_sold_time_sk",
    "cs_order_number",
    "cs_quantity",
    "cs_net_paid",
)
EXPECTATIONS = {
    "has_item": "i_item_id IS NOT NULL",
    "has_sale_time": "cs_sold_date_sk IS NOT NULL AND cs_sold_time_sk IS NOT NULL",
    "positive_quantity": "cs_quantity > 0",
    "ships_after_sale": "cs_ship_date_sk >= cs_sold_date_sk",
}
STREAM_EXPECTATIONS = {
    "has item": "i_item_id IS NOT NULL",
    "ships_after_sale": "cs_ship_date_sk >= cs_sold_date_sk",
    "no_loss": "cs_net_profit >= 0",
}
CHANNEL_COLUMNS = (
    "cs_order_number",
    "cs_item_sk",
    "cs_bill_customer_sk",
    "cs_sold_date_sk",
    "cs_sold_time_sk",
    "cs_quantity",
    "cs_net_paid",
    "channel",
)
EXTRACT_LIMIT = 100_000_000


def sales_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `sales_r_bronze` from its spec: latest lines per item and day, filtered by quantity."""
    return run_bundled_spec(spark, "sales_r", raw=data_dir)


def sales_coded_spec_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales load from a spec built in code, writing `sales` with no declared schema."""
    spec = Spec(
        source=FileSource(raw_path(data_dir, "sales_feed*")),
        steps=[KEEP_LATEST_DAILY_LINES, DROP_UNUSED, LARGE_QUANTITIES],
        target=TableTarget("sales", mode="overwrite"),
    )
    namespace = Namespace.fresh(spark, "sales")
    return run_spec(spark, spec, namespace.catalog, namespace.schema).read()


def spec_filter_before_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest large sale per item and day, filtering out small sales before ranking."""
    return run_bundled_spec(spark, "last_large_sale", raw=data_dir)


def spec_custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order lines, using a custom step to derive the sale time."""

    def add_sale_time(df: DataFrame) -> DataFrame:
        sold_at = julian_to_timestamp(col("cs_sold_date_sk"), col("cs_sold_time_sk"))
        return df.withColumn("sold_at", sold_at)

    customer_key = "cs_bill_customer_sk"
    spec = Spec(
        source=FileSource(raw_path(data_dir, "catalog_sales")),
        steps=[
            Filter(f"{customer_key} IS NOT NULL"),
            Custom(add_sale_time, row_wise=True, repeatable=True),
            KeepLatest([customer_key], order=["sold_at"]),
            Select(
                [
                    customer_key,
                    "cs_order_number",
                    "cs_item_sk",
                    "cs_quantity",
                    "sold_at",
                ]
            ),
        ],
        target=TableTarget("last_orders", mode="overwrite"),
    )
    namespace = Namespace.fresh(spark, "sales")
    return run_spec(spark, spec, namespace.catalog, namespace.schema).read()


def spec_custom_reader_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load large-quantity lines from both sales channels using a custom reader and writer."""

    def read_channels() -> DataFrame:
        catalog_df = read_raw(spark, data_dir, "catalog_sales")
        feed_df = read_raw(spark, data_dir, "sales_feed").select(
            *catalog_df.columns, lit("feed")
        )
        return catalog_df.withColumn("channel", lit("catalog")).union(feed_df)

    def write_by_channel(df: DataFrame, catalog: str, schema: str) -> str:
        target = Namespace(spark, catalog, schema)
        target.save(df, "sales_channels", "overwrite", partition_by=["channel"])
        return target.qualify("sales_channels")

    spec = Spec(
        read_channels, write_by_channel, [LARGE_QUANTITIES, Select(CHANNEL_COLUMNS)]
    )
    namespace = Namespace.fresh(spark, "sales")
    return spark.read.table(run_spec(spark, spec, namespace.catalog, namespace.schema))


def sales_dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered order lines, keeping one row per order and item."""
    return run_bundled_spec(spark, "order_lines", raw=data_dir)


def item_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each item."""
    return run_bundled_spec(spark, "current_item", raw=data_dir)


def sales_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line retained by the sales load to its deduplicated billing customer."""
    lines_df = LARGE_QUANTITIES(
        KEEP_LATEST_DAILY_LINES(read_raw(spark, data_dir, "sales_feed"))
    )
    customers_df = build_spec_dataframe(
        spark, bundled_specs(spark, raw=data_dir).load("customer")
    )
    # Materializing pins the row selected for each customer and lets Spark split skewed join
    # partitions, which it does not do for a join directly after an aggregation.
    customers_df = materialize(
        customers_df.select("c_custkey", "c_name", "c_mktsegment"), "customers"
    )
    joined_df = join_dimension(
        lines_df, customers_df, "cs_bill_customer_sk", "c_custkey"
    )
    return joined_df.select(*LINE_SUMMARY, *customers_df.columns)


def write_extract(namespace: Namespace, df: DataFrame, folder: str) -> DataFrame:
    """Join order lines to `catalog_item`, overwrite a raw folder, and read the result back."""
    target = FolderTarget(folder, mode="overwrite")
    target.write(
        join_dimension(df, namespace.read("catalog_item"), "cs_item_sk", "i_item_sk"),
        namespace,
    )
    return target.read(namespace)


def sales_extract_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to items and write them to the raw folder that the sales spec reads."""
    namespace = _register_source_tables(spark, data_dir)
    return write_extract(
        namespace, namespace.read("catalog_sales"), _extract_folder(namespace)
    )


def sales_extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract and, once it is complete, load it with the sales spec."""
    namespace = _register_source_tables(spark, data_dir)
    write_extract(
        namespace, namespace.read("catalog_sales"), _extract_folder(namespace)
    )
    specs = bundled_specs(spark, raw=str(namespace.location))
    return run_named_spec(specs, namespace.catalog, namespace.schema, "sales_r").read()


def sales_limited_extract(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Extract up to `limit` order lines and return each selected line with an `in_extract` flag.

    The limit applies before the join, so a line with no matching item counts toward it but is not
    extracted. It defaults to half the row count, capped at `EXTRACT_LIMIT`.
    """
    namespace = _register_source_tables(spark, data_dir)
    lines_df = namespace.read("catalog_sales")
    items_df = namespace.read("catalog_item")
    limited_df = take_rows(
        lines_df, min(EXTRACT_LIMIT, lines_df.count() // 2) if limit is None else limit
    )
    write_extract(namespace, limited_df, _extract_folder(namespace))
    return join_dimension(
        limited_df, items_df, "cs_item_sk", "i_item_sk", "left"
    ).select(
        "cs_order_number",
        "cs_item_sk",
        "cs_sold_date_sk",
        "cs_sold_time_sk",
        "cs_quantity",
        "cs_net_paid",
        "i_item_id",
        "i_product_name",
        col("i_item_sk").isNotNull().alias("in_extract"),
    )


def sales_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines, orders and net paid dropped by the extract per null or unknown item key."""
    lines_df, items_df = (
        read_raw(spark, data_dir, name) for name in ("catalog_sales", "catalog_item")
    )
    return (
        find_unmatched_facts(lines_df, items_df, "cs_item_sk", "i_item_sk")
        .groupBy("cs_item_sk")
        .agg(
            count("*").alias("lost_lines"),
            count_distinct("cs_order_number").alias("lost_orders"),
            F.sum("cs_net_paid").alias("lost_net_paid"),
        )
    )


def sales_batch_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed, and count the rows that pass and fail each of `EXPECTATIONS`."""
    spec = Spec(
        source=FileSource(raw_path(data_dir, "sales_feed")),
        target=TableTarget("sales_all", layer="bronze", mode="overwrite"),
        expectations=EXPECTATIONS,
    )
    namespace = Namespace.fresh(spark, "sales")
    result = run_spec(spark, spec, namespace.catalog, namespace.schema)
    return create_report(
        spark,
        [(*counts, result.rows_written) for counts in result.expectations],
        "expectation string, passed_rows bigint, failed_rows bigint, rows_written bigint",
    )


def sales_step_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales load and report input rows, output rows and output columns for each step."""
    namespace = Namespace.fresh(spark, "sales")
    spec = bundled_specs(spark, raw=data_dir).load("sales_r")
    return create_report(
        spark,
        run_spec(
            spark, spec, namespace.catalog, namespace.schema, count_steps=True
        ).steps,
        "step_number int, step_name string, rows_in bigint, rows_out bigint, columns_out int",
    )


def sales_rank_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (item, day) keys where a tie on the latest sale time leaves multiple rows per key."""
    feed_df = read_raw(spark, data_dir, "sales_feed")
    keys = KEEP_LATEST_DAILY_LINES.columns
    return find_latest_row_ties(feed_df, keys, "cs_sold_time_sk").select(
        *keys,
        col("cs_sold_time_sk").alias("last_time_sk"),
        "group_rows",
        "kept_rows",
        "distinct_kept_rows",
    )


def sales_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each char and varchar column of the feed against the length in the schema file."""
    declared_schema = bundled_specs(spark).schema("sales_r")
    return length_violations(read_raw(spark, data_dir, "sales_feed"), declared_schema)


def sales_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and approximate distinct counts for every column of the feed."""
    return profile_columns(read_raw(spark, data_dir, "sales_feed"))


def sales_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that account for at least 1% of the feed's rows."""
    return find_hot_keys(
        read_raw(spark, data_dir, "sales_feed"), "i_item_id", share=0.01
    )


def bronze_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customers and sales with their declared schemas and return a data dictionary."""
    namespace = Namespace.fresh(spark, "dictionary")
    specs = bundled_specs(spark, raw=data_dir)
    tables_by_spec = {"customer": "customer_all", "sales_r": "sales_all"}

    def load_and_describe(spec_name: str) -> DataFrame:
        target = TableTarget(
            tables_by_spec[spec_name], layer="bronze", mode="overwrite"
        )
        spec = replace(specs.load(spec_name), steps=(), target=target)
        run_spec(spark, spec, namespace.catalog, namespace.schema)
        return data_dictionary(namespace, str(target))

    customer_columns_df, sales_columns_df = run_in_parallel(
        spark, load_and_describe, tables_by_spec
    )
    return customer_columns_df.unionByName(sales_columns_df)


def warehouse_totals(namespace: Namespace, path_pattern: str) -> DataFrame:
    """Load all delivery folders matching a pattern into one table and aggregate by warehouse."""
    spec = Spec(
        FileSource(path_pattern), TableTarget("deliveries", "bronze", mode="overwrite")
    )
    return (
        run_spec(namespace.spark, spec, namespace.catalog, namespace.schema)
        .read()
        .groupBy("cs_warehouse_sk")
        .agg(count("*").alias("row_count"), F.sum("cs_quantity").alias("quantity_sum"))
    )


def stream_sales_files(namespace: Namespace, folder: str) -> DataFrame:
    """Append large-quantity lines from new raw files in a folder and return the target table."""
    spec = Spec(
        source=FileSource(
            folder, schema=bundled_specs(namespace.spark).schema("sales_r")
        ),
        steps=[DROP_UNUSED, LARGE_QUANTITIES],
        target=TableTarget("large_sales", layer="bronze", mode="append"),
    )
    return stream_spec(namespace.spark, spec, namespace.catalog, namespace.schema)


def stream_checked_sales(
    namespace: Namespace,
    folder: str,
    files_per_batch: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Append large-quantity lines from new files, counting violations of `STREAM_EXPECTATIONS`.

    Returns one row per `expectation` with cumulative pass and fail counts, and `table_rows`.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    spec = Spec(
        source=FileSource(
            folder, "parquet", options, bundled_specs(namespace.spark).schema("sales_r")
        ),
        steps=[LARGE_QUANTITIES],
        target=TableTarget("checked_sales", layer="bronze", mode="append"),
        expectations=STREAM_EXPECTATIONS,
    )
    row_count = stream_spec(
        namespace.spark,
        spec,
        namespace.catalog,
        namespace.schema,
        after_batch=after_batch,
    ).count()
    totals_df = get_stream_counts(namespace, str(spec.target)).totals(
        STREAM_EXPECTATIONS
    )
    return create_report(
        namespace.spark,
        [(*row, row_count) for row in totals_df.collect()],
        "expectation string, passed_rows bigint, failed_rows bigint, table_rows bigint",
    )


def reload_sales(
    namespace: Namespace,
    data_dir: str,
    target: TableTarget | FolderTarget,
    declared: StructType,
    condition: str = "true",
) -> None:
    """Overwrite a target with the filtered feed. On failure, raise and preserve existing rows."""
    source = FileSource(raw_path(data_dir, "sales_feed"))
    target = replace(target, mode="overwrite")
    spec = Spec(source, target, [Filter(condition)], declared)
    run_spec(namespace.spark, spec, namespace.catalog, namespace.schema)


def merge_sales_delivery(
    namespace: Namespace, lines_df: DataFrame, delivery_id: str
) -> bool:
    """Upsert a delivery into the latest-lines table. Return False if it was already merged."""
    return _latest_lines_target(namespace).merge(DROP_UNUSED(lines_df), delivery_id)


def read_merged_sales(namespace: Namespace) -> DataFrame:
    """Return the equivalent of a full sales load over all merged deliveries."""
    return LARGE_QUANTITIES(_latest_lines_target(namespace).read())


def _latest_lines_target(namespace: Namespace) -> MergeTarget:
    """Return the merge target for the latest lines per item and day.

    Small-quantity lines are stored too, so they can supersede older large ones that arrive late.
    """
    return MergeTarget(namespace, "sales_last_lines", KEEP_LATEST_DAILY_LINES)


def _register_source_tables(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = Namespace.fresh(spark, "sales")
    for table in ("catalog_sales", "catalog_item"):
        namespace.register_files(table, raw_path(data_dir, table))
    return namespace


def _extract_folder(namespace: Namespace) -> str:
    return raw_path(str(namespace.location), "sales_feed")
