from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from smeltery.errors import SourceError
from smeltery.operators import tree
from smeltery.operators.tree import (
    folder_totals,
    list_objects,
    find_matching_lines,
    find_reachable_folders,
    find_unreachable_objects,
)
from smeltery.sources.folders import read_folder_tree
from smeltery.storage import materialize
from tests.support import assert_rows_equal, create_df

SCHEMA = """
    object_id long, parent_id long, object_name string, object_type string,
    content binary, modified_at timestamp
"""


@pytest.fixture
def objects(spark):
    entries = [
        (1, None, "Users", "DIRECTORY", None),
        (2, 1, "a b", "REPO", b"x"),
        (3, 2, "one", "NOTEBOOK", b"abc"),
        (4, 2, "empty", "DIRECTORY", None),
        (5, 1, "two.txt", "NOTEBOOK", None),
        (6, None, "Users/a b", "DIRECTORY", None),
        (7, 6, "lookalike", "NOTEBOOK", b""),
        (8, None, "top", "NOTEBOOK", b""),
        (10, 3, "under a notebook", "DIRECTORY", None),
        (11, 99, "under a missing parent", "DIRECTORY", None),
        (12, 13, "in a cycle", "DIRECTORY", None),
        (13, 12, "Users", "DIRECTORY", None),
        (14, 14, "its own parent", "DIRECTORY", None),
        *[(parent + 10, parent, "lost", "NOTEBOOK", b"") for parent in range(10, 15)],
    ]
    return create_df(
        spark, SCHEMA, *[(*row, datetime.fromtimestamp(row[0], UTC)) for row in entries]
    )


@pytest.mark.parametrize(
    ("start", "object_type", "paths"),
    [
        ("/Users", "NOTEBOOK", ["/Users/a b/one", "/Users/two.txt"]),
        ("/Users/a b/", "NOTEBOOK", ["/Users/a b/one"]),
        ("/Users/a", "NOTEBOOK", []),
        ("/Nobody", "NOTEBOOK", []),
        ("/Users", "DIRECTORY", ["/Users/a b/empty"]),
        (
            "/",
            "NOTEBOOK",
            ["/Users/a b/one", "/Users/two.txt", "/Users/a b/lookalike", "/top"],
        ),
    ],
)
def test_list_objects_traverses_only_folders(objects, start, object_type, paths):
    assert_rows_equal(
        list_objects(objects, start, object_type).select("path"), *[(p,) for p in paths]
    )


def test_unreachable_objects_are_listed_with_reason(objects):
    assert_rows_equal(
        find_unreachable_objects(objects).select("object_id", "reason"),
        (10, "parent_not_a_folder"),
        (11, "missing_parent"),
        *[
            (object_id, "unreachable_parent")
            for object_id in [12, 13, 14, *range(20, 25)]
        ],
    )


def test_folder_totals_include_all_reachable_descendants(objects):
    assert_rows_equal(
        folder_totals(objects).withColumn(
            "last_modified", unix_seconds("last_modified")
        ),
        (1, "/Users", 1, 4, 2, 4, 5),
        (2, "/Users/a b", 2, 2, 1, 3, 4),
        (4, "/Users/a b/empty", 3, 0, 0, 0, None),
        (6, "/Users/a b", 1, 1, 1, 0, 7),
    )


def test_traversal_has_no_depth_limit(spark):
    chain = [(n, n - 1 or None, "d", "DIRECTORY", None, None) for n in range(1, 301)]
    cycle = [
        (1000 + n, 1000 + (n + 1) % 7, "r", "DIRECTORY", None, None) for n in range(7)
    ]
    folders = sorted(
        find_reachable_folders(create_df(spark, SCHEMA, *chain, *cycle)).collect()
    )
    assert folders == [(n, "/d" * n, list(range(1, n + 1))) for n in range(1, 301)]


def test_deep_branch_does_not_rematerialize_resolved_folders(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(tree, "materialize", materialize_spy)
    chain = [(n, n - 1 or None, "d", "DIRECTORY", None, None) for n in range(1, 17)]
    shallow_folders = [(n, 1, "s", "DIRECTORY", None, None) for n in range(100, 600)]
    assert (
        find_reachable_folders(
            create_df(spark, SCHEMA, *chain, *shallow_folders)
        ).count()
        == 516
    )
    assert [df.count() for df in materialized_dfs] == [516, 14, 12, 8]


def test_search_is_literal_and_ignores_only_ascii_case(spark):
    # The invalid UTF-8 byte is intentional.
    content = "a.K\r\n\naxk\na.\u212a\nA.k a.k\r\r\n".encode() + b"\xffa.k"
    files_df = create_df(
        spark, "id int, content binary", (1, content), (2, None), (3, b"")
    )
    matches_df = find_matching_lines(files_df, "a.k")
    assert_rows_equal(
        matches_df, (1, 1, "a.K"), (1, 5, "A.k a.k\r"), (1, 6, "\ufffda.k")
    )


def test_read_folder_tree_reads_matching_files_recursively(spark, tmp_path):
    root = tmp_path / "my 100% é"
    files = {"a.nb": b"x\r\ny\n", "k=v/b c/%20+é.nb": b"\xff", "k=v/skipped.dat": b"z"}
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    files_df = read_folder_tree(spark, f"{root}/", "*.nb")
    assert_rows_equal(
        files_df, ("a.nb", 5, "x\r\ny\n"), ("k=v/b c/%20+é.nb", 1, "\ufffd")
    )


def test_lists_all_files_when_tree_exceeds_single_walk_limit(spark, tmp_path):
    sizes = {f"{n % 40}/_in={n % 3}/.{n} %é.nb": n % 2 for n in range(3_000)}
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
    (tmp_path / "empty.nb").mkdir()
    expected = [(path, size, "x" * size) for path, size in sizes.items()]
    assert_rows_equal(read_folder_tree(spark, str(tmp_path), "*.nb"), *expected)
    assert_rows_equal(read_folder_tree(spark, str(tmp_path / "empty.nb")))
    with pytest.raises(SourceError):
        read_folder_tree(spark, str(tmp_path / "absent"))
