from collections import Counter

import pytest

from smeltery.jobs import sales, sales_sql
from tests.support import assert_matches_sql, to_multiset, query_multiset


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sales.sales_bronze_load, sales_sql.BRONZE_SALES),
        (sales.sales_coded_spec_load, sales_sql.PLAIN_SALES),
        (sales.spec_filter_before_rank, sales_sql.LATEST_LARGE_SALES),
        (sales.spec_custom_step, sales_sql.LATEST_CUSTOMER_ORDERS),
        (sales.spec_custom_reader_writer, sales_sql.LARGE_LINES_BY_CHANNEL),
        (sales.item_current_version, sales_sql.CURRENT_ITEMS),
        (sales.sales_extract_to_folder, sales_sql.LINES_WITH_ITEMS),
        (sales.sales_extract_to_bronze, sales_sql.BRONZE_EXTRACT),
        (sales.sales_join_losses, sales_sql.UNMATCHED_LINE_COUNTS),
        (sales.sales_batch_expectations, sales_sql.EXPECTATION_COUNTS),
        (sales.sales_step_row_counts, sales_sql.STEP_ROW_COUNTS),
        (sales.sales_rank_ties, sales_sql.TIED_ITEM_DAYS),
        (sales.sales_length_violations, sales_sql.LENGTH_VIOLATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_matches_sql(job(spark, data_dir), duck, sql)


def test_deduplication_keeps_one_intact_row_per_order_and_item(spark, data_dir, duck):
    deduped_df = sales.sales_dedupe_order_lines(spark, data_dir)
    assert to_multiset(deduped_df) <= query_multiset(duck, "FROM catalog_sales")
    keys_sql = "SELECT DISTINCT cs_order_number, cs_item_sk FROM catalog_sales"
    assert_matches_sql(
        deduped_df.select("cs_order_number", "cs_item_sk"), duck, keys_sql
    )


def test_customer_join_uses_one_record_per_customer(spark, data_dir, duck):
    joined_df = sales.sales_customer_join(spark, data_dir)
    expected_sql = f"""
        SELECT {sales_sql.LINE_SUMMARY}, cs_bill_customer_sk AS c_custkey
        FROM ({sales_sql.LARGE_LATEST_LINES})
        WHERE cs_bill_customer_sk IN (SELECT c_custkey FROM customer_feed)
    """
    assert_matches_sql(joined_df.drop("c_name", "c_mktsegment"), duck, expected_sql)
    customers = set(
        to_multiset(joined_df.select("c_custkey", "c_name", "c_mktsegment"))
    )
    assert len(customers) == len({key for key, *_ in customers})
    source_customers = query_multiset(
        duck, "SELECT c_custkey, c_name, c_mktsegment FROM customer_feed"
    )
    assert customers <= set(source_customers)


def test_limited_extract_selects_half_the_rows_before_joining(
    spark, data_dir, duck, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        sales, "_extract_folder", lambda home: str(tmp_path / "extract")
    )
    all_rows = query_multiset(
        duck,
        """
        SELECT cs_order_number, cs_item_sk, cs_sold_date_sk, cs_sold_time_sk, cs_quantity,
            cs_net_paid, i_item_id, i_product_name, i_item_sk IS NOT NULL
        FROM catalog_sales LEFT JOIN catalog_item ON cs_item_sk = i_item_sk
        """,
    )
    selected_rows = to_multiset(sales.sales_limited_extract(spark, data_dir))
    assert selected_rows.total() == all_rows.total() // 2
    assert selected_rows <= all_rows
    extract_df = spark.read.parquet(str(tmp_path / "extract"))
    assert len(extract_df.columns) == 56 and to_multiset(extract_df) <= query_multiset(
        duck, sales_sql.LINES_WITH_ITEMS
    )
    assert extract_df.count() == sum(
        count for row, count in selected_rows.items() if row[-1]
    )


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(
    spark, data_dir, duck
):
    rows = sales.sales_column_profile_approx(spark, data_dir).collect()
    profile = {name: stats for name, *stats in rows}
    assert sorted(profile) == sorted(duck.table("sales_feed").columns)
    for name, (row_count, null_count, estimate) in profile.items():
        counts_sql = (
            f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM sales_feed"
        )
        [(total, non_null_count, distinct_count)] = duck.sql(counts_sql).fetchall()
        assert (row_count, null_count) == (total, total - non_null_count)
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_reports_hot_keys_with_at_least_one_percent_of_rows(spark, data_dir, duck):
    key_counts = Counter(
        key for (key,) in duck.sql("SELECT i_item_id FROM sales_feed").fetchall()
    )
    total = key_counts.total()
    report_rows = sales.sales_hot_keys_approx(spark, data_dir).collect()
    hot_keys = {
        key
        for key, count in key_counts.items()
        if key is not None and count >= total / 100
    }
    assert hot_keys and hot_keys <= {row.i_item_id for row in report_rows}
    for key, estimate, total_rows in report_rows:
        assert key_counts[key] >= total / 200 and total_rows == total
        assert abs(estimate - key_counts[key]) <= max(total / 400, 1)


def test_data_dictionary_matches_both_table_schemas(spark, data_dir, duck):
    rows = sales.bronze_data_dictionary(spark, data_dir).collect()
    rows_by_column = {row.column_name: row for row in rows}
    assert len(rows) == 67
    types = [
        rows_by_column[name].data_type
        for name in ("i_item_id", "i_item_desc", "c_acctbal", "age")
    ]
    assert types == ["char(16)", "varchar(200)", "decimal(15,2)", "int"]
    for row in rows:
        is_customer = row.table_name == "customer_all_bronze"
        feed = duck.table("customer_feed" if is_customer else "sales_feed")
        assert row.has_comment == (is_customer and row.column_position <= 9)
        assert is_customer or feed.columns[row.column_position - 1] == row.column_name
        column_expr = row.column_name if row.column_name in feed.columns else "NULL"
        assert row.null_rows == len(feed.filter(f"{column_expr} IS NULL"))
