"""DuckDB reference queries for the workspace jobs, run against views named after the raw tables."""

_WITH_REACHABLE = """
    WITH RECURSIVE reachable AS (
        SELECT object_id, object_type, '/' || object_name AS path, []::BIGINT[] AS ancestors
        FROM workspace_objects WHERE parent_id IS NULL
        UNION ALL
        SELECT child.object_id, child.object_type, path || '/' || child.object_name,
            list_append(ancestors, folder.object_id)
        FROM reachable folder JOIN workspace_objects child ON child.parent_id = folder.object_id
        WHERE folder.object_type IN ('DIRECTORY', 'REPO')
    )
"""

FOLDER_TOTALS = f"""
    {_WITH_REACHABLE}, below AS (
        SELECT unnest(ancestors) AS folder_id, reachable.object_type AS kind,
            octet_length(content) AS size, modified_at
        FROM reachable JOIN workspace_objects USING (object_id)
    )
    SELECT object_id, path, (len(ancestors) + 1)::INT AS depth, count(folder_id) AS object_count,
        count(*) FILTER (kind = 'NOTEBOOK') AS notebook_count,
        coalesce(sum(size), 0)::BIGINT AS content_bytes, max(modified_at) AS last_modified
    FROM reachable LEFT JOIN below ON folder_id = object_id
    WHERE object_type IN ('DIRECTORY', 'REPO')
    GROUP BY ALL
"""

UNREACHABLE_OBJECTS = f"""
    {_WITH_REACHABLE}
    SELECT lost.object_id, lost.parent_id, lost.object_name, lost.object_type,
        CASE WHEN parent.object_id IS NULL THEN 'missing_parent'
            WHEN parent.object_type IN ('DIRECTORY', 'REPO') THEN 'unreachable_parent'
            ELSE 'parent_not_a_folder' END AS reason
    FROM workspace_objects lost
    LEFT JOIN workspace_objects parent ON parent.object_id = lost.parent_id
    WHERE lost.object_id NOT IN (SELECT object_id FROM reachable)
"""
