"""Find word spans that approximately match a licence template at any position in a text.

Neither trimming a bigram absent from the template nor adding one present in it lowers the Dice
coefficient, so a span starts and ends with a maximal run of template bigrams. To reach Dice d
against a template of t bigrams, a span must share at least t d / (2 - d) of them, and can be at
most (2 - d) / d times the template's length unless it contains duplicate bigrams.

A single-sentence template is a notice. When scoring against a notice, the span size is clamped to
at least the notice size. Otherwise "released under the" in ordinary prose would match "released
under the Unlicense".
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    flatten,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.expressions import SPANS, let, span, total

_PATTERNS = """array<struct<
    license: string, codes: array<bigint>, bits: array<bigint>, min_size: int, need: int, reach: int
>>"""
# Spans are indexed in blocks of this many words, so overlap checks only compare nearby spans.
_BLOCK_WORDS = 512
_SIGN_BIT = -(2**63)
_ROUNDING = 1e-9


class TemplateFeatures(NamedTuple):
    license: str
    bigrams: Sequence[str]
    is_notice: bool


class SpanMatcher:
    """Matches spans against templates stored as query plan literals, with 0-based bigram codes."""

    def __init__(self, templates: Sequence[TemplateFeatures], min_dice: float):
        vocab = sorted(
            {bigram for template in templates for bigram in template.bigrams}
        )
        patterns = [_build_pattern(template, vocab, min_dice) for template in templates]
        self._min_dice = min_dice
        self._reach = max((pattern["reach"] for pattern in patterns), default=0)
        self._known = from_json(lit(json.dumps(vocab)), "array<string>")
        self._patterns = from_json(lit(json.dumps(patterns)), _PATTERNS)

    def codes(self, bigrams: Column, is_known: Callable[[Column], Column]) -> Column:
        """Encode each bigram as its template vocabulary index, or a negative hash if unknown."""

        def encode(vocab: Column, bigram: Column) -> Column:
            vocab_index = when(is_known(bigram), array_position(vocab, bigram) - 1)
            return vocab_index.otherwise(xxhash64(bigram).bitwiseOR(_SIGN_BIT))

        return let(
            self._known, lambda vocab: transform(bigrams, lambda x: encode(vocab, x))
        )

    def best(self, codes: Column) -> Column:
        """Return the best span per licence: `license`, `dice`, `shared`, `start` and `end`.

        `start` and `end` are word offsets. A span is suppressed if higher-scoring spans cover more
        than half of its words.
        """

        def search(codes: Column, hits: Column, hit_codes: Column) -> Column:
            candidates = F.filter(
                self._patterns,
                lambda pattern: when(
                    F.size(hit_codes) < pattern["need"], False
                ).otherwise(
                    F.size(array_intersect(pattern["codes"], hit_codes))
                    >= pattern["need"]
                ),
            )
            matches = flatten(
                transform(candidates, lambda x: self._similar(codes, hits, x))
            )
            return self._unrivalled(matches, F.size(codes))

        def search_with_hits(codes: Column, hits: Column) -> Column:
            hit_codes = array_distinct(transform(hits, lambda pos: codes[pos]))
            return let(hit_codes, lambda bound: search(codes, hits, bound))

        def search_with_codes(codes: Column) -> Column:
            hits = array_compact(
                transform(codes, lambda code, pos: when(code >= 0, pos))
            )
            return let(hits, lambda bound: search_with_hits(codes, bound))

        return let(codes, search_with_codes)

    def _similar(self, codes: Column, hits: Column, pattern: Column) -> Column:
        """Return one template's best span at each candidate start, if it reaches `min_dice`."""
        # Starts within a long run are at most 2 * reach apart, so each window covers 3 * reach.
        reach = pattern["reach"]

        def find_starts(positions: Column) -> Column:
            def is_start(pos: Column, i: Column) -> Column:
                def has_preceding_run(length: Column | int) -> Column:
                    return get(positions, i - length).eqNullSafe(pos - length)

                is_anchor = ~has_preceding_run(1) | (
                    has_preceding_run(reach) & (pos % reach == 0)
                )
                return is_anchor & (
                    get(positions, i + pattern["need"] - 1) - pos < reach
                )

            return F.filter(positions, is_start)

        def find_best_span(start: Column) -> Column:
            last = least(start + 3 * reach, F.size(codes)) - 1
            window = transform(sequence(start, last), lambda pos: codes[pos])
            return let(window, lambda bound: _best_prefix(bound, start, pattern))

        positions = F.filter(hits, lambda pos: _contains_bigram(pattern, codes[pos]))
        candidates = transform(let(positions, find_starts), find_best_span)
        return F.filter(candidates, lambda match: match["dice"] >= self._min_dice)

    def _unrivalled(self, matches: Column, num_bigrams: Column) -> Column:
        def get_block_index(pos: Column) -> Column:
            return floor(pos / _BLOCK_WORDS).cast("int")

        def build_state(blocks: Column, results: Column) -> Column:
            return struct(blocks.alias("taken"), results.alias("found"))

        def accumulate(acc: Column, match: Column) -> Column:
            blocks = acc["taken"]
            results = acc["found"]
            start = match["start"]
            end = match["end"]

            def count_overlap(other: Column) -> Column:
                overlap = least(end, other["end"]) - greatest(start, other["start"])
                return greatest(overlap, lit(0))

            # Unlike `transform`, `slice` avoids copying the unchanged blocks.
            first = greatest(get_block_index(start - 3 * self._reach), lit(0))
            last = get_block_index(end)
            nearby_blocks = F.slice(blocks, first + 1, last - first + 1)
            new_blocks = concat(
                F.slice(blocks, 1, first),
                transform(
                    nearby_blocks, lambda spans: array_append(spans, span(start, end))
                ),
                F.slice(blocks, last + 2, F.size(blocks)),
            )
            is_suppressed = (
                2 * total(transform(blocks[get_block_index(start)], count_overlap))
                > end - start
            )
            is_duplicate = array_contains(results["license"], match["license"])
            new_results = when(is_duplicate, results).otherwise(
                array_append(results, match)
            )
            return when(is_suppressed, acc).otherwise(
                build_state(new_blocks, new_results)
            )

        def add_sort_key(match: Column) -> Column:
            return struct(-match["dice"], -match["shared"], match.alias("own"))

        initial_state = build_state(
            array_repeat(array().cast(SPANS), get_block_index(num_bigrams) + 1),
            array().cast(
                "array<struct<license: string, dice: double, shared: int, start: int, end: int>>"
            ),
        )
        ranked = sort_array(transform(matches, add_sort_key))["own"]
        return aggregate(ranked, initial_state, accumulate)["found"]


def _build_pattern(
    template: TemplateFeatures, vocab: Sequence[str], min_dice: float
) -> dict:
    """Build a template's search pattern. A match needs `need` shared bigrams within `reach`."""
    bigrams = set(template.bigrams)
    min_share = max(min_dice / (2 - min_dice), _ROUNDING)
    min_overlap = len(bigrams) * (min_dice if template.is_notice else min_share)
    codes = [code for code, bigram in enumerate(vocab) if bigram in bigrams]
    bitset = sum(1 << code for code in codes)
    return {
        "license": template.license,
        "codes": codes,
        "bits": [bitset >> offset & 0xFFFFFFFF for offset in range(0, len(vocab), 32)],
        "min_size": len(bigrams) if template.is_notice else 0,
        "need": max(math.ceil(min_overlap - _ROUNDING), 1),
        "reach": min(math.floor(len(template.bigrams) / min_share + _ROUNDING), 2**29),
    }


def _contains_bigram(pattern: Column, code: Column) -> Column:
    bit = getbit(pattern["bits"][shiftright(code, 5)], (code % 32).cast("int"))
    return when(code >= 0, bit == 1).otherwise(False)


def _best_prefix(window: Column, start: Column, pattern: Column) -> Column:
    """Return the span for the window prefix with the highest Dice coefficient.

    Deduplication preserves order, so each distinct bigram's 1-based position is the number of
    distinct bigrams in the prefix ending there.
    """

    def get_size_if_shared(code: Column, i: Column) -> Column:
        return when(_contains_bigram(pattern, code), i + 1)

    def score_prefix(size: Column, i: Column) -> Column:
        dice = (
            2
            * (i + 1)
            / (greatest(size, pattern["min_size"]) + F.size(pattern["codes"]))
        )
        return struct(dice.alias("dice"), (i + 1).alias("shared"), size.alias("size"))

    def select_best(distinct_codes: Column) -> Column:
        prefix_sizes = array_compact(transform(distinct_codes, get_size_if_shared))

        def build_span(best: Column) -> Column:
            # A template may end with repeats of earlier bigrams. Extend the span to include them.
            prefix_end = array_position(window, distinct_codes[best["size"] - 1])
            misses = transform(
                window, lambda code, pos: when(~_contains_bigram(pattern, code), pos)
            )
            later_misses = let(
                prefix_end, lambda end: F.filter(misses, lambda pos: pos >= end)
            )
            num_bigrams = coalesce(get(later_misses, 0), F.size(window))
            return struct(
                pattern["license"].alias("license"),
                best["dice"].alias("dice"),
                best["shared"].alias("shared"),
                start.alias("start"),
                (start + num_bigrams + 1).alias("end"),
            )

        return let(array_max(transform(prefix_sizes, score_prefix)), build_span)

    return let(array_distinct(window), select_best)
