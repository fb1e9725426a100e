"""Detect licence texts and notices by word-bigram Dice similarity to templates.

Text is tokenised into lowercase alphanumeric words, so matching ignores case, punctuation, comment
markers and line wrapping. A line is a candidate if it contains a template bigram or has fewer than
two words. Each run of consecutive candidate lines is scored as a passage, as are its paragraphs,
lines and sentences. `SpanMatcher` also searches the full text regardless of these boundaries, to
find licences embedded in prose, adjacent licences and mid-sentence notices.

With p bigrams in a passage, t in a template and s in both, Dice is 2s / (p + t). Since s is bounded
by t and by the number of passage bigrams in the template vocabulary, a size filter prunes most
templates and nearly all prose before any intersection is computed.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from smeltery.llm.expressions import let
from smeltery.llm.frames import select_texts
from smeltery.llm.license_stretches import SpanMatcher, TemplateFeatures
from smeltery.llm.license_templates import TEMPLATES, Template

_WORD = r"[\p{L}\p{N}]+"
# An original-case word and its trailing separator. U+0130 ends a word because its lowercase form
# ends in a combining mark.
_WORD_AND_SEPARATOR = r"(?:[\p{L}\p{N}&&[^İ]]++İ?|İ)[^\p{L}\p{N}]*+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s+"
# Line endings are normalised first, so this character is safe to use as a run delimiter.
_RUN_BREAK = "\r"
_MATCH_FIELDS = ("license", "dice", "shared")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Return `doc_id`, the primary `license`, its `dice` score and all `findings` for each row.

    A passage matches its most similar template if it scores at least `min_dice`. `findings` holds
    the best match per licence (`license`, `dice`, `shared` bigram count, `passage`), excluding any
    contained in a finding with more shared bigrams. The primary finding has the most shared
    bigrams, with ties broken by Dice score, then by licence name.

    `license` and `dice` are null when there are no findings, as for null and empty texts. Templates
    with fewer than two words never match. Duplicate rows are preserved.
    """
    catalog = _TemplateCatalog(templates, min_dice)
    matches = array_compact(
        transform(catalog.passages(col("text")), catalog.best_match)
    )
    matches = let(matches, lambda bound: catalog.with_stretches(col("text"), bound))
    findings_df = select_texts(docs).select(
        "doc_id", _select_best_matches(matches).alias("findings")
    )
    primary = get("findings", 0)
    return findings_df.select(
        "doc_id",
        primary["license"].alias("license"),
        primary["dice"].alias("dice"),
        "findings",
    )


class _TemplateCatalog:
    """Matches passages against licence templates stored as query plan literals."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        features = [
            TemplateFeatures(
                name, list(map(" ".join, pairwise(words))), _is_one_sentence(text)
            )
            for name, text in templates
            if len(
                words := re.findall(
                    r"[^\W_]+", text.lower().replace("licence", "license")
                )
            )
            > 1
        ]
        entries = [
            {"license": name, "bigrams": sorted(set(bigrams))}
            for name, bigrams, _ in features
        ]
        self._min_dice = min_dice
        self._stretches = SpanMatcher(features, min_dice)
        self._known = [
            lit(bigram) for bigram in sorted({b for e in entries for b in e["bigrams"]})
        ]
        self._templates = from_json(
            lit(json.dumps(entries)),
            "array<struct<license: string, bigrams: array<string>>>",
        )

    def passages(self, text: Column) -> Column:
        def is_candidate(bigrams: Column) -> Column:
            return (size(bigrams) == 0) | exists(bigrams, self._is_known)

        def split_run(run: Column) -> Column:
            delimiters = (_PARAGRAPH_BREAK, "\n", _SENTENCE_BREAK)
            return concat(
                array(run), *[split(run, delimiter) for delimiter in delimiters]
            )

        lines = transform(
            split(_normalize_line_endings(text), "\n"),
            lambda line: when(
                let(_extract_bigrams(line), is_candidate), line
            ).otherwise(_RUN_BREAK),
        )
        runs = split(array_join(lines, "\n"), _RUN_BREAK)
        passages = flatten(
            transform(F.filter(runs, lambda run: run.rlike(_WORD)), split_run)
        )
        return array_distinct(transform(passages, lambda x: btrim(x, lit(" \t\n"))))

    def best_match(self, passage: Column) -> Column:
        """Return the passage's best template match, or null if none reaches `min_dice`."""

        def match_templates(bigrams: Column, num_known: Column) -> Column:
            def compute_dice(num_shared: Column, template: Column) -> Column:
                return 2 * num_shared / (size(bigrams) + size(template["bigrams"]))

            def passes_size_filter(template: Column) -> Column:
                return (
                    compute_dice(least(num_known, size(template["bigrams"])), template)
                    >= self._min_dice
                )

            def build_finding(template: Column) -> Column:
                return let(
                    size(array_intersect(bigrams, template["bigrams"])),
                    lambda num_shared: struct(
                        template["license"].alias("license"),
                        compute_dice(num_shared, template).alias("dice"),
                        num_shared.alias("shared"),
                        passage.alias("passage"),
                    ),
                )

            findings = transform(
                F.filter(self._templates, passes_size_filter), build_finding
            )
            matches = F.filter(
                findings, lambda finding: finding["dice"] >= self._min_dice
            )
            can_match = (num_known > 0) & (
                2 * num_known / (size(bigrams) + num_known) >= self._min_dice
            )
            return when(can_match, get(_rank_findings(matches, "dice", "shared"), 0))

        return let(
            array_distinct(_extract_bigrams(passage)),
            lambda x: let(
                size(F.filter(x, self._is_known)), lambda n: match_templates(x, n)
            ),
        )

    def with_stretches(self, text: Column, matches: Column) -> Column:
        """Append findings for the text's best spans to `matches`.

        Spans with the same `license`, `dice` and `shared` as an existing match are skipped.
        """

        def is_new(span: Column) -> Column:
            def get_dedup_key(match: Column) -> Column:
                return struct(*[match[name].alias(name) for name in _MATCH_FIELDS])

            return ~exists(
                matches, lambda other: get_dedup_key(other) == get_dedup_key(span)
            )

        def build_finding(span: Column) -> Column:
            def extract_passage(words: Column) -> Column:
                leading_words = F.slice(
                    words, span["start"] + 1, span["end"] - span["start"] - 1
                )
                last_word = regexp_extract(get(words, span["end"] - 1), _WORD, 0)
                return concat_ws("", leading_words, last_word)

            words = regexp_extract_all(
                _normalize_line_endings(text), lit(_WORD_AND_SEPARATOR), 0
            )
            match_fields = [span[name].alias(name) for name in _MATCH_FIELDS]
            return struct(*match_fields, let(words, extract_passage).alias("passage"))

        spans = self._stretches.best(
            self._stretches.codes(_extract_bigrams(text), self._is_known)
        )
        return concat(matches, transform(F.filter(spans, is_new), build_finding))

    def _is_known(self, bigram: Column) -> Column:
        return bigram.isin(self._known)


def _is_one_sentence(text: str) -> bool:
    return not re.search(_SENTENCE_BREAK, text.strip())


def _normalize_line_endings(text: Column) -> Column:
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def _extract_bigrams(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))

    normalized = replace(lower(text), lit("licence"), lit("license"))
    return let(regexp_extract_all(normalized, lit(_WORD), 0), build_bigrams)


def _rank_findings(findings: Column, *sort_fields: str) -> Column:
    """Sort findings by `sort_fields` descending, then by licence and passage."""
    keyed = transform(
        findings,
        lambda x: struct(*[-x[name] for name in sort_fields], x.alias("finding")),
    )
    return sort_array(keyed)["finding"]


def _select_best_matches(matches: Column) -> Column:
    def deduplicate_by_license(ranked: Column, names: Column) -> Column:
        return transform(
            array_distinct(names),
            lambda name: element_at(ranked, array_position(names, name).cast("int")),
        )

    def drop_nested_findings(findings: Column) -> Column:
        def is_nested_in(inner: Column, outer: Column) -> Column:
            return (outer["shared"] > inner["shared"]) & outer["passage"].contains(
                inner["passage"]
            )

        return F.filter(
            findings, lambda x: ~exists(findings, lambda y: is_nested_in(x, y))
        )

    best_matches = let(
        _rank_findings(matches, "dice", "shared"),
        lambda ranked: let(
            ranked["license"], lambda names: deduplicate_by_license(ranked, names)
        ),
    )
    return _rank_findings(let(best_matches, drop_nested_findings), "shared", "dice")
