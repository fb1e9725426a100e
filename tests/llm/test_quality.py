import random
from collections import Counter

import numpy as np
import pytest

from smeltery.llm.quality import (
    BAD,
    RULES,
    Rule,
    fit_label_model,
    filter_by_quality,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_extra_columns,
    documents,
    with_doc_ids,
    generate_text,
)
from tests.support import assert_rows_equal, rows_of

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = with_doc_ids(generate_text(seed, 60) for seed in range(200))
# Synthetic prose, deliberately corrupted in four ways.
LOW_QUALITY_DOCS = with_doc_ids(
    (
        corrupt(generate_text(seed, 40))
        for seed in range(10)
        for corrupt in (
            lambda text: text.replace(" ", "### "),
            lambda text: text.replace(" ", " | "),
            lambda text: text.upper().replace(" ", "!! "),
            lambda text: " ".join(
                word for word in text.split() for _ in range(len(text) % 9 + 4)
            ),
        )
    ),
    1_000,
)


def test_base_signals_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "\n", "\r\n", "\v", "é😀", " ", "<#", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "ab c d e f g h i a bc d e f g h i",
        "la " * 100_000,
    ]
    rows = [*with_doc_ids(texts), (None, generate_text(1, 150_000)), (0, texts[0])]
    actual = rows_of(
        score_quality(documents(spark, *rows)).select("doc_id", *BASE_COLUMNS)
    )
    assert actual == Counter(
        (doc_id, *brute_force.base_quality(text)) for doc_id, text in rows
    )


def test_million_word_text_is_scored_without_truncation(spark):
    words = [f"w{i}" for i in range(1_000_000)]
    scored_df = score_quality(documents(spark, (1, " ".join(words + words[:20]))))
    assert_rows_equal(scored_df.select("n_words", "n_repeat_words"), (1_000_020, 40))


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    shape = (200_000, 5)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.7, 0.98]
    accuracy_on_bad = [0.6, 0.8, 0.9, 0.6, 0.3]
    is_good = rng.random((shape[0], 1)) < 0.7
    is_correct = rng.random(shape) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random(shape) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def test_uninformative_rule_is_outvoted(spark):
    rules = [*RULES, Rule("coin", "word_chars % 2 = 0", "word_chars % 2 = 1")]
    scored_rows = score_quality(
        documents(spark, *CLEAN_DOCS, *LOW_QUALITY_DOCS), rules
    ).collect()
    assert {row.doc_id for row in scored_rows if row.kept} == {
        doc_id for doc_id, _ in CLEAN_DOCS
    }
    assert sum(row.kept and BAD in row.votes for row in scored_rows) > 50


def test_preserves_good_rows_when_low_quality_text_is_heavily_duplicated(spark):
    good_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (None, CLEAN_DOCS[1][1]),
        (LOW_QUALITY_DOCS[0][0], CLEAN_DOCS[2][1]),
    ]
    bad_rows = [
        *LOW_QUALITY_DOCS,
        *with_doc_ids([LOW_QUALITY_DOCS[0][1]] * 500, 2_000),
        *with_doc_ids(EDGE_CASE_TEXTS),
        (None, None),
    ]
    docs_df = documents(spark, *good_rows, *bad_rows)
    filtered_df = filter_by_quality(docs_df)
    assert_rows_equal(filtered_df.select("doc_id", "text"), *good_rows)
    assert_keeps_extra_columns(filtered_df, docs_df)


@pytest.mark.parametrize(
    "rows, kept",
    [([], 0), (CLEAN_DOCS[:1], 1), (CLEAN_DOCS, 200), (LOW_QUALITY_DOCS[::4], 0)],
)
def test_empty_or_single_class_corpus(spark, rows, kept):
    assert score_quality(documents(spark, *rows)).filter("kept").count() == kept


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        score_quality(documents(spark), RULES * 2)


def test_short_text_is_not_penalized_for_long_number(spark):
    doc_with_number = (500, f"{generate_text(1, 21)} {'0123456789' * 5}")
    scored_df = score_quality(
        documents(spark, *CLEAN_DOCS, *LOW_QUALITY_DOCS, doc_with_number)
    ).filter("doc_id = 500")
    assert_rows_equal(
        scored_df.selectExpr("kept", f"array_contains(votes, {BAD})"), (True, False)
    )
