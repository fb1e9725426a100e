from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from smeltery.llm.arrays import RollingHash
from smeltery.llm.decontamination import WindowIndex, decontaminate, find_contamination
from smeltery.llm.texts import ALPHANUMERIC, Words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_extra_columns,
    documents,
    with_doc_ids,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df

LONG, OTHER = words(1, 40), words(2, 30)
BENCHMARK_ITEMS = [
    (9, " ".join(LONG)),
    (10, " ".join(LONG[20:] + OTHER)),
    (10, " ".join(LONG[20:] + OTHER)),
    (11, "Two, words"),
    (12, "Ünï"),
    (None, "without an id"),
    (13, None),
    (14, "?!"),
]
DOCS = [
    *with_doc_ids(EDGE_CASE_TEXTS),
    (20, " ".join(words(3, 50) + LONG + OTHER)),
    (21, ",\n".join(LONG[:13]).upper()),
    (21, " ".join(LONG[:12])),
    (22, " ".join(words(4, 247) + LONG[:13])),
    (23, " ".join(words(4, 248) + LONG[:13])),
    (24, " ".join(words(5, 200_000) + ["TWO_words"])),
    (25, "Ünï ünï ÜNÏ Ünïs " + " ".join(LONG[:14] + ["two", "words"])),
    *[(None, "this is without an id")] * 2,
]


def benchmark(spark, *items):
    return with_clashing_columns(
        create_df(spark, "item_id bigint, text string", *items)
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 200])
def test_contamination_matches_brute_force_search(spark, shard_bytes):
    rows = find_contamination(
        documents(spark, *DOCS),
        benchmark(spark, *BENCHMARK_ITEMS),
        shard_bytes=shard_bytes,
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows
    )
    assert actual == Counter(brute_force.contamination(DOCS, BENCHMARK_ITEMS))
    assert {row.doc_id for row in rows if row.contaminated} == {20, 21, 22, 25, None}


def test_drops_contaminated_documents_without_a_shuffle(spark):
    docs_df = documents(spark, *DOCS)
    clean_df = decontaminate(docs_df, benchmark(spark, *BENCHMARK_ITEMS))
    assert_rows_equal(
        clean_df.select("doc_id", "text"), *DOCS[:8], DOCS[10], DOCS[12], DOCS[13]
    )
    assert_keeps_extra_columns(clean_df, docs_df)
    plan = get_executed_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_removes_contaminated_spans_from_original_text(spark):
    docs_df = documents(
        spark, (1, "É: TWO words! Stay; Ünï."), (2, None), (3, " as it was ")
    )
    docs_df = docs_df.withColumn("n_chars", lit(-1))
    clean_df = decontaminate(
        docs_df, benchmark(spark, *BENCHMARK_ITEMS), remove="spans"
    )
    expected = [(1, "É: ! Stay; .", 12), (2, None, -1), (3, " as it was ", -1)]
    assert_rows_equal(clean_df.select("doc_id", "text", "n_chars"), *expected)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        RollingHash, "of", lambda _, starts, ends: np.zeros(len(starts), np.int64)
    )
    index = WindowIndex(pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13)
    assert list(index.hits(Words([b"b a c d"], ALPHANUMERIC))) == [(0, 2, 4, {"2"})]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark), benchmark(spark, *BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(documents(spark, (1, "two words")), benchmark(spark))
    assert result_df.collect() == [(1, 2, 0, [], [], False)]
