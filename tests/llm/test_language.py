from itertools import product

import pytest

from smeltery.errors import ModelError
from smeltery.llm.language import (
    MAX_LANGUAGES,
    fit_language_filters,
    identify_languages,
)
from tests.llm.support import (
    documents,
    with_doc_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, create_df

# Eleven synthetic languages, so the language bitmasks need a second byte.
SYLLABLES = {
    **{
        f"l{c}": [c + v + suffix for v, suffix in product("aeiou", ("", "n"))]
        for c in "bdfgklmps"
    },
    "ru": ["жи", "во", "да", "ст", "рой"],
    "zh": list("山水天人大中"),
}


def create_training_df(spark, *rows):
    return with_clashing_columns(create_df(spark, "text string, lang string", *rows))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    noisy_rows = [
        (generate_text(99, 80, SYLLABLES["lb"]), "ld"),
        (generate_text(1, 9), None),
        (None, "lb"),
        ("", "ld"),
    ]
    return fit_language_filters(
        create_training_df(spark, *rows, *noisy_rows, *[noisy_rows[0]] * 100)
    )


def test_identifies_unseen_texts_case_insensitively_without_shuffle(spark, filters):
    texts = [
        generate_text(500, 12, syllables).upper() for syllables in SYLLABLES.values()
    ]
    result = identify_languages(documents(spark, *with_doc_ids(texts)), filters)
    assert [(row.lang_pred, row.score > 0.8) for row in sorted(result.collect())] == [
        (lang, True) for lang in SYLLABLES
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_long_text_is_not_truncated(spark, filters):
    text = (
        generate_text(1, 100_000, SYLLABLES["lb"])
        + " "
        + generate_text(2, 150_000, SYLLABLES["ls"])
    )
    assert (
        identify_languages(documents(spark, (1, text)), filters).first().lang_pred
        == "ls"
    )


def test_texts_without_letters_are_undetermined_and_duplicates_are_preserved(
    spark, filters
):
    rows = [(1, None), (1, None), (2, ""), (None, "12 ?! 😀"), (4, "́")]
    result = identify_languages(documents(spark, *rows), filters)
    assert_rows_equal(result, *[(doc_id, "und", 0.0) for doc_id, _ in rows])


def test_breaks_ties_by_training_row_count_then_language_name(spark):
    rows = [("same words", lang) for lang in ("c", "c", "b", "b", "a")]
    tied_filters = fit_language_filters(create_training_df(spark, *rows))
    result = identify_languages(
        documents(spark, (1, "same words"), (2, "ψψψ")), tied_filters
    )
    assert_rows_equal(result, (1, "b", 1.0), (2, "b", 0.0))


def test_coverage_corrects_for_false_positives_in_overloaded_filter(spark):
    han_chars = [chr(0x4E00 + offset) for offset in range(6000)]
    rows = [
        (generate_text(seed, 8000, han_chars[:3000]), "crowded") for seed in range(10)
    ]
    overloaded_filters = fit_language_filters(
        create_training_df(spark, *rows), min_share=0
    )
    assert overloaded_filters.false_positive_rates[0] > 0.1
    assert (
        overloaded_filters.coverage([generate_text(1, 20_000, han_chars[3000:])])[0, 0]
        < 0.02
    )


def test_filters_fitted_on_sample_identify_language(spark):
    rows = [
        (generate_text(seed, 30, SYLLABLES[lang]), lang)
        for lang in ("lb", "lk")
        for seed in range(300)
    ]
    sampled_filters = fit_language_filters(
        create_training_df(spark, *rows), texts_per_language=20
    )
    assert (
        sampled_filters.coverage([generate_text(900, 20, SYLLABLES["lk"])]).argmax()
        == 1
    )


def test_empty_tables(spark, filters):
    assert identify_languages(documents(spark), filters).isEmpty()
    untrained_filters = fit_language_filters(create_training_df(spark))
    assert_rows_equal(
        identify_languages(documents(spark, (1, "some text")), untrained_filters),
        (1, "und", 0.0),
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ModelError):
        fit_language_filters(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'a' text", "id lang")
        )
