"""DuckDB SQL equivalents of the customer jobs, querying views named after the raw tables."""

_COMPARED_COLUMNS = (
    "c_name",
    "c_address",
    "c_nationkey",
    "c_phone",
    "c_acctbal",
    "c_mktsegment",
    "c_comment",
    "age",
)
_CONFLICT_EXPRESSIONS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)

PUBLIC_CUSTOMERS = (
    "SELECT c_mktsegment, c_custkey, c_nationkey, c_acctbal FROM customer_feed"
)

KEY_CONFLICTS = f"""
    SELECT c_custkey, count(*) AS row_count, count(DISTINCT ({", ".join(_COMPARED_COLUMNS)})) AS versions,
        concat_ws(',', {_CONFLICT_EXPRESSIONS}) AS differing_columns
    FROM customer_feed GROUP BY c_custkey HAVING versions > 1
"""

STRICT_CUSTOMERS = """
    SELECT c_custkey, if(bad_balance, NULL, balance)::DECIMAL(7, 2) AS c_acctbal,
        if(bad_age, NULL, age)::TINYINT AS age, faults = '' AS accepted,
        nullif(faults, '') AS faults
    FROM (
        SELECT c_custkey, age, round(c_acctbal, 2) AS balance,
            abs(balance) > 99999.99 AS bad_balance, age NOT BETWEEN -128 AND 127 AS bad_age,
            concat_ws(',', if(c_custkey IS NULL, 'c_custkey', NULL),
                if(bad_balance, 'c_acctbal', NULL), if(bad_age, 'age', NULL)) AS faults
        FROM customer_feed
    )
"""
