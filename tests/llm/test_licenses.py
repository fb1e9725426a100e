import random
import re
import textwrap
from itertools import combinations, pairwise, permutations

import pytest

from smeltery.llm.license_templates import FULL_TEXTS, TEMPLATES, Template
from smeltery.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan

# Synthetic prose in which every line shares a bigram with at least one template.
ENGLISH_TEXT = """The history of the mill goes back to the year when a flood swept through our valley.
Farmers brought their grain in the autumn, and most of the flour went downstream by boat.
When a railway came to the nearest town, trade moved away and the great wheel stood still.
""" + "\n".join(
    f"Some of the people there say {generate_text(n, 20)}" for n in range(8)
)


def detect_licenses(spark, *texts, **options):
    rows = (
        scan_licenses(documents(spark, *with_doc_ids(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[finding.license for finding in row.findings] for row in rows]


def dice(left, right):
    a, b = (set(pairwise(re.findall(r"\w+", text))) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def brute_force_main_dice(text, notices, min_dice):
    """Return the Dice score of a line's primary match, scoring the line and its spans without pruning."""
    tokens = text.split()
    line_matches = []
    span_matches = []
    for name, notice_text in notices:
        notice_bigrams = set(pairwise(notice_text.split()))
        line_matches.append(
            (
                -dice(text, notice_text),
                -len(notice_bigrams & set(pairwise(tokens))),
                name,
            )
        )
        hits = {
            pos
            for pos, bigram in enumerate(pairwise(tokens))
            if bigram in notice_bigrams
        }
        for start in (pos for pos in hits if pos - 1 not in hits):
            candidates = []
            for end in range(start + 2, len(tokens) + 1):
                span_bigrams = set(pairwise(tokens[start:end]))
                overlap = len(span_bigrams & notice_bigrams)
                size = max(len(span_bigrams), len(notice_bigrams))
                candidates.append(
                    (
                        -2 * overlap / (size + len(notice_bigrams)),
                        -overlap,
                        name,
                        start,
                        end,
                    )
                )
            span_matches.append(min(candidates))
    matches, covered_positions = [min(line_matches)], []
    for score, overlap, name, start, end in sorted(span_matches):
        if 2 * sum(start <= pos < end for pos in covered_positions) <= end - start:
            covered_positions += range(start, end)
            matches.append((score, overlap, name))
    best_by_license = {
        name: (n, score)
        for score, n, name in sorted(matches)[::-1]
        if -score >= min_dice
    }
    return -min(best_by_license.values())[1] if best_by_license else 0


def test_each_template_matches_only_its_own_license(spark):
    licenses = detect_licenses(spark, *[template.text for template in TEMPLATES])
    assert licenses == [[template.license] for template in TEMPLATES]


def test_detects_rewrapped_header_in_source_file(spark):
    def make_source_file(text):
        header = textwrap.indent(textwrap.fill(text.upper(), 70), " * ").replace(
            "\n", "\r\n"
        )
        return f"/* Copyright 2020 Nobody\r\n{header}\r\n */\r\n{generate_text(1, 500)}"

    licenses = detect_licenses(
        spark, *[make_source_file(template.text) for template in FULL_TEXTS]
    )
    assert licenses == [[template.license] for template in FULL_TEXTS]


def test_detects_notices_in_prose(spark):
    assert detect_licenses(
        spark,
        f"{generate_text(1, 22)} This project is licensed under the MIT licence. {generate_text(2, 30)}",
        "All rights reserved.\nLicensed under CC BY-NC 4.0.\nAll rights reserved.",
        f"{generate_text(3, 200_000)}\nReleased under the Apache License, Version 2.0",
        "The river runs under the bridge, and the general public may use it without limitation.",
    ) == [
        ["MIT"],
        ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        ["Apache-2.0"],
        [],
    ]


def test_detects_full_texts_embedded_in_english_prose(spark):
    texts = [
        f"İ {ENGLISH_TEXT}\n\n{template.text}\n{ENGLISH_TEXT}"
        for template in FULL_TEXTS
    ]
    rows = (
        scan_licenses(documents(spark, *with_doc_ids(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, (name, text) in zip(rows, FULL_TEXTS, strict=True):
        (finding,) = row.findings
        assert (finding.license, finding.dice) == (name, 1.0)
        assert text.strip("\n./") in finding.passage
        assert dice(finding.passage.lower(), text.lower()) == 1


def test_detects_both_adjacent_licenses_without_false_positives(spark):
    pairs = list(permutations(FULL_TEXTS, 2))
    licenses = detect_licenses(
        spark, *[first.text + second.text for first, second in pairs]
    )
    assert list(map(sorted, licenses)) == [
        sorted(template.license for template in pair) for pair in pairs
    ]


def test_mid_sentence_notice_matches_only_if_it_names_a_license(spark):
    assert detect_licenses(
        spark,
        "Our tool, which was released under the MIT License last spring, has many happy users.",
        "The photos belong to their makers, with all\nrights reserved until they say otherwise.",
        "The water is released under the bridge, and bread is distributed under the old oak.",
        "SPDX-License-Identifier: Zlib",
    ) == [["MIT"], ["LicenseRef-All-Rights-Reserved"], [], []]


def test_detects_license_after_thousands_of_notices(spark):
    text = (
        "it is released under the GPLv3 and " * 5_000
        + f"{FULL_TEXTS[0].text} {ENGLISH_TEXT}"
    )
    assert detect_licenses(spark, text) == [["Apache-2.0", "GPL-3.0"]]


def test_edited_text_score_equals_best_span_score(spark):
    rng, vocabulary = random.Random(2), words(2, 24)
    template = Template(
        "L", f"{' '.join(vocabulary[:12])}. {' '.join(vocabulary[12:])}"
    )
    texts, expected = [], {}
    for n in range(150):
        tokens = (
            words(f"before {n}", 6)
            + vocabulary[rng.randrange(8) :]
            + words(f"after {n}", 6)
        )
        for noise_word in words(f"odd {n}", rng.randrange(7)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice([noise_word, rng.choice(vocabulary)]),
            )
        spans = combinations(range(len(tokens) + 1), 2)
        best_score = max(
            dice(" ".join(tokens[start:end]), template.text) for start, end in spans
        )
        texts.append(textwrap.fill(" ".join(tokens), 20))
        expected[n] = pytest.approx(best_score) if best_score >= 0.8 else None
    result = scan_licenses(documents(spark, *with_doc_ids(texts)), [template])
    assert dict(result.select("doc_id", "dice").collect()) == expected


def test_size_pruning_does_not_drop_matches(spark):
    rng, vocabulary = random.Random(1), words(1, 60)
    templates = [
        Template(f"L{size:02}", " ".join(vocabulary[:size])) for size in range(3, 60, 7)
    ]
    texts = [
        " ".join(
            word if rng.random() > 0.1 else "odd"
            for word in vocabulary[: rng.randint(2, 60)]
        )
        for _ in range(200)
    ]
    result = scan_licenses(
        documents(spark, *with_doc_ids(texts)), templates, min_dice=0.7
    )
    best_scores = [brute_force_main_dice(text, templates, 0.7) for text in texts]
    expected = {
        doc_id: pytest.approx(score) if score >= 0.7 else None
        for doc_id, score in enumerate(best_scores)
    }
    assert dict(result.select("doc_id", "dice").collect()) == expected


def test_breaks_ties_by_license_name(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "free for all"),
        Template("C", "free"),
    ]
    assert detect_licenses(spark, "Free for all!", "free", templates=templates) == [
        ["A"],
        [],
    ]


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udf_or_shuffle(spark):
    rows = [*with_doc_ids(EDGE_CASE_TEXTS), (None, "plain"), (0, None)]
    result = scan_licenses(documents(spark, *rows))
    assert_rows_equal(
        result.drop("findings"), *[(doc_id, None, None) for doc_id, _ in rows]
    )
    plan = get_executed_plan(
        scan_licenses(spark.range(1).selectExpr("id doc_id", "string(id) text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_tables(spark):
    assert detect_licenses(spark) == []
    assert detect_licenses(spark, "Released under the MIT License.", templates=[]) == [
        []
    ]
