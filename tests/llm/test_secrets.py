import random
import re

from pyspark.sql.functions import length

from smeltery.llm.secrets import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_extra_columns,
    documents,
    with_doc_ids,
)
from tests.support import assert_rows_equal, settings

# All credentials here and in the tests below are fake.
ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
SECRET_KEY = "MadeUp/0" * 5
HEX_TOKEN = "0123456789abcdef" * 2


def detect_secrets(spark, *texts, **options):
    findings_by_doc = dict(
        find_secrets(documents(spark, *with_doc_ids(texts)), **options).collect()
    )
    return [
        [
            (finding.kind, text[finding.start : finding.end])
            for finding in findings_by_doc[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_strong_secrets_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *"=:= \"'\né😀",
        "ToKen",
        "api_key",
        "paſsword",
        "abc",
        "AKIA",
        ACCESS_KEY_ID,
        HEX_TOKEN,
        HEX_TOKEN[:12],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefgh",
        f"é token={HEX_TOKEN} " * 20_000,
        "a" * 1_000_000,
    ]
    findings_by_doc = dict(
        find_secrets(documents(spark, *with_doc_ids(texts))).collect()
    )
    for doc_id, text in enumerate(texts):
        strong_matches = [
            (finding.kind, finding.start, finding.end)
            for finding in findings_by_doc[doc_id]
            if finding.is_strong
        ]
        assert strong_matches == brute_force.strong_secrets(text)


def test_reports_weak_matches_near_complementary_match(spark):
    assert detect_secrets(
        spark,
        f"{SECRET_KEY}\n{ACCESS_KEY_ID}",
        "host: db.example.org:5432\nuser: ann\npwd: h#t!",
        "see postgres://ann:p4$$@db.example.org/shop.",
        f"endpoint = https://api.example.org token = {HEX_TOKEN}",
    ) == [
        [("key", SECRET_KEY), ("access", ACCESS_KEY_ID)],
        [("endpoint", "db.example.org:5432"), ("login", "ann"), ("password", "h#t!")],
        [
            ("url_login", "ann"),
            ("url_password", "p4$$"),
            ("endpoint", "db.example.org"),
        ],
        [("endpoint", "api.example.org"), ("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
    ]


def test_ignores_weak_matches_without_complementary_match_in_scope(spark):
    texts = [
        SECRET_KEY,
        "pwd: abc pass: xyz",
        "user: ann at https://example.org",
        f"https://example.org?v={SECRET_KEY}",
        "user: ann\n \npwd: abc",
        "[one]\nuser: ann\n[other]\npwd: abc",
    ]
    assert detect_secrets(spark, *texts) == [[]] * len(texts)


def test_distance_limit_is_exact_across_bin_boundaries(spark):
    cases = [(offset, gap) for offset in range(0, 40, 3) for gap in range(10, 16)]
    texts = [f"{' ' * offset}uid=ann{' ' * gap}pwd=abc" for offset, gap in cases]
    counts = list(map(len, detect_secrets(spark, *texts, reach=20)))
    assert counts == [2 if gap + 7 <= 20 else 0 for _, gap in cases]


def test_redacts_rows_independently_despite_duplicate_or_null_ids(spark):
    rows = [
        (1, f"﻿😀 token='{HEX_TOKEN}z'﻿ and {ACCESS_KEY_ID}", "﻿😀 token='#'﻿ and #"),
        (1, "clean", "clean"),
        *[(None, f"{HEX_TOKEN}﻿!", "#﻿!")] * 2,
        (2, "user=ann pwd=abc", "user=# pwd=#"),
        *[(doc_id, text, text) for doc_id, text in with_doc_ids(EDGE_CASE_TEXTS, 10)],
    ]
    docs_df = documents(spark, *[row[:2] for row in rows]).withColumn(
        "n_chars", length("text")
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in rows
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), *expected)
    assert_keeps_extra_columns(redacted_df, docs_df)


def test_redaction_shuffles_only_candidate_documents(spark, capsys):
    clean_texts = [f"see https://example.org/{i}" for i in range(500)]
    docs_df = documents(
        spark, *with_doc_ids([*clean_texts, "user: ann\n\npwd: abc", ACCESS_KEY_ID])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        redacted_df = redact_secrets(docs_df, mask="#")
        texts = [row.text for row in sorted(redacted_df.collect())]
    assert texts == [*clean_texts, "user: ann\n\npwd: abc", "#"]
    redacted_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 20


def test_no_documents(spark):
    assert find_secrets(documents(spark)).isEmpty()
    assert redact_secrets(documents(spark)).isEmpty()


def test_fully_redacts_text_with_many_credentials(spark):
    # These credentials are fake test data.
    lines = [f"user=u{i} password=madeUp{i} é" for i in range(50_000)]
    [row] = redact_secrets(documents(spark, (1, "\n".join(lines)))).collect()
    assert row.text.split("\n") == ["user=[REDACTED] password=[REDACTED] é"] * len(
        lines
    )
