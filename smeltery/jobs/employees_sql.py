"""DuckDB SQL equivalents of the employee jobs that do not require parsing workbooks."""

REPEATED_UPLOADS = """
    SELECT first(workbook_id ORDER BY modified_at, workbook_id) AS first_workbook_id,
        count(*) AS uploads, octet_length(content) AS size_bytes,
        min(modified_at) AS first_uploaded, max(modified_at) AS last_uploaded
    FROM employee_workbooks GROUP BY content HAVING count(*) > 1
"""
