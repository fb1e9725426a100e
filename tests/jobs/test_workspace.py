import re
from collections import Counter, defaultdict

import pytest

from smeltery.jobs import workspace, workspace_sql
from tests.support import assert_matches_sql, rows_of


def decode_content(content):
    return content.decode(errors="replace")


@pytest.fixture(scope="module")
def objects(duck):
    return duck.table("workspace_objects").to_arrow_table().to_pylist()


def test_folder_totals_match_reference_sql(spark, data_dir, duck):
    totals_df = workspace.workspace_folder_totals(spark, data_dir)
    assert_matches_sql(totals_df, duck, workspace_sql.FOLDER_TOTALS)


def test_unreachable_objects_match_reference_sql(spark, data_dir, duck):
    unreachable_df = workspace.workspace_unreachable_objects(spark, data_dir)
    assert_matches_sql(unreachable_df, duck, workspace_sql.UNREACHABLE_OBJECTS)


def test_listing_matches_recursive_traversal(spark, data_dir, objects):
    children = defaultdict(list)
    for entry in objects:
        children[entry["parent_id"]].append(entry)

    def walk(folder, parent_path):
        path = f"{parent_path}/{folder['object_name']}"
        if folder["object_type"] not in ("DIRECTORY", "REPO"):
            return
        for entry in children[folder["object_id"]]:
            yield from walk(entry, path)
            if entry["object_type"] == "NOTEBOOK":
                content = entry["content"]
                notebook_path = f"{path}/{entry['object_name']}"
                size_and_text = (
                    (None, None)
                    if content is None
                    else (len(content), decode_content(content))
                )
                yield entry["object_id"], notebook_path, entry[
                    "source_language"
                ], *size_and_text

    roots = [entry for entry in children[None] if entry["object_name"] == "Users"]
    expected = Counter(row for root in roots for row in walk(root, ""))
    assert expected and rows_of(workspace.notebook_listing(spark, data_dir)) == expected


def test_search_matches_line_by_line_scan(spark, data_dir, objects):
    expected = Counter(
        (
            entry["object_id"],
            line_number,
            entry["object_name"],
            decode_content(line.removesuffix(b"\r")),
        )
        for entry in objects
        if entry["object_type"] == "NOTEBOOK" and entry["content"]
        for line_number, line in enumerate(entry["content"].split(b"\n"), start=1)
        if b"_bronze" in line.lower()
    )
    assert (
        expected
        and rows_of(workspace.notebook_text_search(spark, data_dir)) == expected
    )


def test_table_usage_matches_brute_force_word_count(spark, data_dir, objects):
    notebook_ids = defaultdict(list)
    modified_times = defaultdict(list)
    for entry in objects:
        if entry["object_type"] == "NOTEBOOK":
            for word in re.findall(rb"\w+", (entry["content"] or b"").lower()):
                if word[1:].endswith(b"_bronze"):
                    notebook_ids[word.decode()].append(entry["object_id"])
                    modified_times[word.decode()].append(entry["modified_at"])
    expected = Counter(
        (
            table,
            len(set(ids)),
            len(ids),
            max(filter(None, modified_times[table]), default=None),
        )
        for table, ids in notebook_ids.items()
    )
    usage = workspace.notebook_table_usage(spark, data_dir).toArrow().to_pylist()
    assert expected and Counter(tuple(row.values()) for row in usage) == expected
