import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.substrings import (
    duplicate_spans,
    greedy_factors,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_doc_ids, words


def assert_equals_brute_force(spark, rows, window=50, **options):
    result = remove_repeated_passages(
        documents(spark, *rows), window, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(brute_force.split(r.text)))
        for r in result
    ]
    assert Counter(actual) == Counter(brute_force.remove_repeats(rows, window))
    assert any(row.n_removed for row in result)


def test_finds_match_across_factor_boundary():
    assert list(greedy_factors("abcdex", "abc-bcde")) == [(0, 3), (3, 5)]
    assert list(duplicate_spans("abcdex", "abc-bcde", 4)) == [(1, 5)]


@given(st.text("abc", max_size=30), st.text("ab", max_size=60), st.integers(1, 7))
def test_spans_cover_exactly_the_windows_found_in_reference(block, reference, window):
    starts = [
        pos
        for pos in range(len(block) - window + 1)
        if block[pos : pos + window] in reference
    ]
    covered = {
        pos
        for span in duplicate_spans(block, reference, window)
        for pos in range(*span)
    }
    assert covered == {pos + offset for pos in starts for offset in range(window)}


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    source, long_doc = words(1, 300), words(2, 60_000)
    rows = [
        *with_doc_ids(EDGE_CASE_TEXTS * 2, 100),
        (None, " ".join(source)),
        (-5, " ".join(source)),
        (-5, " ".join(source[:100] + words(3, 60))),
        *[(7, "\n\t".join(source))] * 2,
        (8, " ".join(words(4, 20) + source[100:150] + words(5, 20))),
        (9, " ".join(words(6, 20) + source[100:149] + words(7, 20))),
        (10, " ".join(source[:40] + source[200:240]).upper()),
        (11, " ".join(words(8, 60) * 3)),
        (12, "la " * 5_000),
        (13, "so " + "la " * 50),
        (2**40, " ".join(long_doc)),
        (2**41, " ".join(long_doc[:30_000] + ["edit"] + long_doc[30_000:])),
    ]
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize("max_references", [3, 10_000])
def test_overlapping_repeats_match_brute_force_for_any_reference_limit(
    spark, max_references
):
    rows = with_doc_ids(
        " ".join(words(seed, seed % 90, vocabulary=3)) for seed in range(150)
    )
    assert_equals_brute_force(
        spark, rows, 8, anchor_words=3, max_references=max_references
    )


def test_deduplicates_passage_shared_by_a_third_of_documents(spark):
    rng, passage = random.Random(1), words(0, 120)

    def make_text(index):
        shared_words = (
            passage[rng.randrange(50) : rng.randrange(70, 120)]
            if index % 3 == 0
            else []
        )
        return " ".join(words(f"a{index}", 30) + shared_words + words(f"b{index}", 30))

    assert_equals_brute_force(
        spark, with_doc_ids(map(make_text, range(900))), max_references=50
    )


def test_preserves_case_and_whitespace_of_remaining_text(spark):
    docs_df = documents(spark, (1, "b c d"), (2, "Ä\tb  c d\ne "))
    deduplicated_row = (
        remove_repeated_passages(docs_df, window=3).filter("doc_id = 2").first()
    )
    assert (deduplicated_row.text, deduplicated_row.spans) == ("Ä\t\ne ", [(1, 4)])


def test_no_documents(spark):
    assert remove_repeated_passages(documents(spark)).isEmpty()
