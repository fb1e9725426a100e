"""DuckDB reference queries for the sales jobs, run against views named after the raw tables."""

LINE_SUMMARY = "i_item_id, cs_sold_date_sk, cs_sold_time_sk, cs_order_number, cs_quantity, cs_net_paid"
UNUSED_COLUMNS = "cs_item_sk, i_rec_start_date, i_item_desc, i_formulation"

# Declared type and length of each char and varchar column.
_LENGTHS = {
    "i_item_id": ("char", 16),
    "i_item_desc": ("varchar", 200),
    "i_brand": ("char", 50),
    "i_class": ("char", 50),
    "i_category": ("char", 50),
    "i_manufact": ("char", 50),
    "i_size": ("char", 20),
    "i_formulation": ("char", 20),
    "i_color": ("char", 20),
    "i_units": ("char", 10),
    "i_container": ("char", 10),
    "i_product_name": ("char", 50),
}
_PADDED = ", ".join(
    f"{name} || repeat(' ', {length} - length({name})) AS {name}"
    for name, (_, length) in _LENGTHS.items()
    if name not in UNUSED_COLUMNS.split(", ")
)
_DECLARED_COLUMNS = f"""
    * REPLACE (
        NULL::BIGINT AS cs_item_sk, NULL::DATE AS i_rec_start_date,
        NULL::VARCHAR AS i_item_desc, NULL::VARCHAR AS i_formulation, {_PADDED}
    )
"""
_IS_LATEST_OF_DAY = """
    rank() OVER (
        PARTITION BY i_item_id, cs_sold_date_sk ORDER BY cs_sold_time_sk DESC NULLS LAST
    ) = 1
"""

LARGE_LATEST_LINES = (
    f"SELECT * FROM sales_feed QUALIFY {_IS_LATEST_OF_DAY} AND cs_quantity > 50"
)

BRONZE_SALES = f"SELECT {_DECLARED_COLUMNS} FROM ({LARGE_LATEST_LINES})"

PLAIN_SALES = f"SELECT * EXCLUDE ({UNUSED_COLUMNS}) FROM ({LARGE_LATEST_LINES})"

LATEST_LARGE_SALES = f"""
    SELECT {LINE_SUMMARY} FROM sales_feed WHERE cs_quantity > 50 QUALIFY {_IS_LATEST_OF_DAY}
"""

LINES_WITH_ITEMS = (
    "SELECT * FROM catalog_sales JOIN catalog_item ON cs_item_sk = i_item_sk"
)

BRONZE_EXTRACT = f"""
    SELECT {_DECLARED_COLUMNS}
    FROM ({LINES_WITH_ITEMS} QUALIFY {_IS_LATEST_OF_DAY} AND cs_quantity > 50)
"""

LATEST_CUSTOMER_ORDERS = """
    SELECT cs_bill_customer_sk, cs_order_number, cs_item_sk, cs_quantity,
        CASE WHEN seconds BETWEEN epoch(DATE '0001-01-01') AND epoch(DATE '9999-12-31') + 86399
            THEN make_timestamp(seconds * 1000000) END AS sold_at
    FROM (
        SELECT *, (cs_sold_date_sk::BIGINT - 2460677) * 86400 + epoch(DATE '2025-01-01')::BIGINT
            + cs_sold_time_sk AS seconds
        FROM catalog_sales WHERE cs_bill_customer_sk IS NOT NULL
    )
    QUALIFY rank() OVER (PARTITION BY cs_bill_customer_sk ORDER BY sold_at DESC NULLS LAST) = 1
"""

CURRENT_ITEMS = """
    SELECT * FROM catalog_item
    QUALIFY rank() OVER (
        PARTITION BY i_item_id ORDER BY i_rec_start_date DESC NULLS LAST, i_item_sk DESC
    ) = 1
"""

UNMATCHED_LINE_COUNTS = """
    SELECT cs_item_sk, count(*) AS lost_lines, count(DISTINCT cs_order_number) AS lost_orders,
        sum(cs_net_paid)::DECIMAL(17, 2) AS lost_net_paid
    FROM catalog_sales ANTI JOIN catalog_item ON cs_item_sk = i_item_sk
    GROUP BY cs_item_sk
"""

EXPECTATION_COUNTS = """
    SELECT expectation, passed_rows, rows_written - passed_rows AS failed_rows, rows_written
    FROM (
        SELECT count(*) AS rows_written,
            count(i_item_id) AS has_item,
            count(cs_sold_date_sk) FILTER (cs_sold_time_sk IS NOT NULL) AS has_sale_time,
            count(*) FILTER (cs_quantity > 0) AS positive_quantity,
            count(*) FILTER (cs_ship_date_sk >= cs_sold_date_sk) AS ships_after_sale
        FROM sales_feed
    ) UNPIVOT (
        passed_rows
        FOR expectation IN (has_item, has_sale_time, positive_quantity, ships_after_sale)
    )
"""

STEP_ROW_COUNTS = f"""
    WITH sizes AS (
        SELECT count(*) AS fed, count(*) FILTER (is_last) AS latest,
            count(*) FILTER (is_last AND cs_quantity > 50) AS large
        FROM (SELECT cs_quantity, {_IS_LATEST_OF_DAY} AS is_last FROM sales_feed)
    )
    SELECT 1 AS step_number, 'read' AS step_name, fed AS rows_in, fed AS rows_out,
        56 AS columns_out FROM sizes
    UNION ALL SELECT 2, 'dedupe', fed, latest, 56 FROM sizes
    UNION ALL SELECT 3, 'select', latest, latest, 52 FROM sizes
    UNION ALL SELECT 4, 'filter', latest, large, 52 FROM sizes
    UNION ALL SELECT 5, 'conform', large, large, 56 FROM sizes
"""

TIED_ITEM_DAYS = f"""
    SELECT i_item_id, cs_sold_date_sk, cs_sold_time_sk AS last_time_sk, group_rows,
        count(*) AS kept_rows, count(DISTINCT whole_row) AS distinct_kept_rows
    FROM (
        SELECT i_item_id, cs_sold_date_sk, cs_sold_time_sk, sales_feed AS whole_row,
            count(*) OVER (PARTITION BY i_item_id, cs_sold_date_sk) AS group_rows
        FROM sales_feed QUALIFY {_IS_LATEST_OF_DAY}
    )
    GROUP BY ALL HAVING count(*) > 1
"""

LENGTH_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}({length})' AS declared_type,
        count({name}) AS checked_rows,
        count(*) FILTER (length(rtrim({name}, ' ')) > {length}) AS too_long_rows,
        max(length(rtrim({name}, ' ')))::INT AS max_length
    FROM sales_feed
    """ for name, (data_type, length) in _LENGTHS.items())

LARGE_LINES_BY_CHANNEL = """
    SELECT cs_order_number, cs_item_sk, cs_bill_customer_sk, cs_sold_date_sk, cs_sold_time_sk,
        cs_quantity, cs_net_paid, channel
    FROM (
        SELECT *, 'catalog' AS channel FROM catalog_sales
        UNION ALL BY NAME SELECT *, 'feed' AS channel FROM sales_feed
    )
    WHERE cs_quantity > 50
"""
