"""Compute the text statistics used by quality rules, as one expression of built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.expressions import let, total

REPEAT_WINDOW = 8


def quality_signals(text: Column) -> Column:
    """Return a struct of counts over an entire non-null text. Words are split on ASCII whitespace.

    n_words, word_chars    Words, and their total length in code points.
    n_distinct_words       Distinct words.
    n_short_words          Words of up to three characters, a proxy for function words in prose.
    n_stutters             Words equal to the previous word.
    n_repeat_words         Words covered by a repeated 8-gram, including its first occurrence.
    n_lines, n_dup_lines   Non-blank lines, and those that duplicate an earlier line.
    n_symbols, n_capitals, n_digits, n_exclamations, n_letters
                           Characters of each class.
    """

    def build_counts(
        words: Column, hashes: Column, lines: Column, residual_text: Column
    ) -> Column:
        def count_chars(char_class: str) -> Column:
            return length(regexp_replace(residual_text, f"[^{char_class}]+", ""))

        word_chars = length(array_join(words, ""))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_distinct_words": size(array_distinct(hashes)),
            "n_short_words": size(F.filter(words, lambda word: length(word) <= 3)),
            "n_stutters": size(F.filter(hashes, lambda x, i: x == get(hashes, i - 1))),
            "n_repeat_words": _count_repeated_words(hashes),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_exclamations": count_chars("!"),
            "n_letters": word_chars
            - length(residual_text)
            + count_chars(r"\p{L}\p{M}"),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    def compute_signals(words: Column) -> Column:
        intermediates = struct(
            transform(words, lambda word: xxhash64(word)).alias("hashes"),
            F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
            # Prose is mostly a-z and whitespace, so strip those once to keep per-class scans short.
            regexp_replace(text, r"[a-z\s]+", "").alias("unusual"),
        )
        return let(
            intermediates,
            lambda x: build_counts(words, x["hashes"], x["lines"], x["unusual"]),
        )

    return let(regexp_extract_all(text, lit(r"\S+"), 0), compute_signals)


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash, and are sorted only if the text contains a duplicate.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor; `least` ignores the resulting null.
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return total(transform(starts, count_new_words))

    def count_repeats(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
        )
        has_repeat = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeat,
            let(let(sort_array(ngrams), find_repeat_starts), count_covered_words),
        )

    # Avoid `slice`: inside a lambda it would copy the whole array for each n-gram.
    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *[get(word_hashes, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    hashes = transform(sequence(lit(0), size(word_hashes) - REPEAT_WINDOW), hash_ngram)
    return coalesce(
        when(size(word_hashes) > REPEAT_WINDOW, let(hashes, count_repeats)), lit(0)
    )
