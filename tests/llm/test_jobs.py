import html
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from tokenizers import Tokenizer

from smeltery.llm import jobs, jobs_sql
from tests.llm import brute_force
from tests.llm.support import documents, with_doc_ids, table
from tests.support import assert_matches_sql, rows_of


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return table(corpus_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.benchmark_contamination, jobs_sql.CONTAMINATION),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "repeated passages", "near duplicates"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as duck:
        for name in ("documents", "benchmark"):
            duck.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_matches_sql(job(spark, corpus_dir), duck, sql)


def test_language_detection_accuracy_on_held_out_documents(spark, corpus_dir):
    docs = table(corpus_dir, "documents", "doc_id", "lang", "text")
    labels = {doc_id: lang for doc_id, lang, text in docs if text}
    rows = jobs.document_languages(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.lang_pred == labels[r.doc_id]
        for r in rows
        if r.held_out and labels.get(r.doc_id)
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct) > 0


def test_toxicity_f1_score_on_held_out_documents(spark, corpus_dir):
    labels = dict(table(corpus_dir, "labels", "doc_id", "toxic"))
    rows = jobs.document_toxicity(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    confusion = Counter(
        (row.predicted, labels.get(row.doc_id)) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_detects_licenses_from_document_notices(spark, corpus_dir, texts):
    license_by_notice = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    detected = dict(
        jobs.document_licenses(spark, corpus_dir).select("doc_id", "license").collect()
    )
    for doc_id, text in texts:
        if declared := {
            license_by_notice[line]
            for line in (text or "").split("\n")
            if line in license_by_notice
        }:
            assert detected[doc_id] in declared
        elif not re.search("(?i)licens|rights|released", text or ""):
            assert detected[doc_id] is None
    assert any(detected.values())


def test_packs_every_token_once_with_under_one_percent_padding(
    spark, corpus_dir, texts, tokenizer_path
):
    encode = Tokenizer.from_file(tokenizer_path).encode
    tokens_by_doc = {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts
    }
    chunks = jobs.packed_sequences(spark, corpus_dir).collect()
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *token_ids)
        )
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 1024 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    padding = sum(
        1024 - length for length in sequence_lengths.values() if length.bit_count() > 1
    )
    assert padding < 0.01 * sum(packed_counts.values())


def test_secrets_match_brute_force_search(spark, corpus_dir, texts):
    rows_by_doc = {
        row.doc_id: row for row in jobs.document_secrets(spark, corpus_dir).collect()
    }
    for doc_id, text in texts:
        secrets, row = (
            brute_force.strong_secrets(text, whole_matches=True),
            rows_by_doc[doc_id],
        )
        serialized_spans = [":".join(map(str, secret)) for secret in secrets]
        kind_counts = Counter(kind for kind, _, _ in secrets)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # Synthetic test data: none of these credentials is real.
    hex_token = "01234567" * 3
    access_key = "AKIA" + "MADEUP00" * 2
    cases = [
        (
            f'é😀 Token = "{hex_token}" {access_key}',
            (1, 1, 1),
            "assign:3:36,hex:12:36,access:38:58",
        ),
        (f"{hex_token}api_key=madeUp", (1, 0, 1), "hex:0:25,assign:24:38"),
        ("user=ann password=madeUp", (1, 0, 0), "login:5:8,assign:9:24"),
        ("user=token=madeUp", (1, 0, 0), "assign:5:17,login:5:10"),
        ("secret=madeUp! uid=ann", (1, 0, 0), "assign:0:13,password:7:14,login:19:22"),
        ("token:token:madeUp", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    docs_df = documents(spark, *with_doc_ids(text for text, _, _ in cases))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, (_, counts, spans) in with_doc_ids(cases):
        high_confidence_spans = ",".join(
            re.findall(r"(?:assign|access|hex):\d+:\d+", spans)
        )
        expected.append(
            (doc_id, *counts, sha256(high_confidence_spans.encode()).hexdigest(), spans)
        )
    assert rows_of(jobs.document_secrets(spark, str(tmp_path))) == Counter(expected)


def test_quality_filter_agrees_with_unseen_labels(spark, corpus_dir, texts):
    rows_by_doc = {
        row.doc_id: row for row in jobs.document_quality(spark, corpus_dir).collect()
    }
    assert all(
        rows_by_doc[doc_id][1:7] == brute_force.base_quality(text)
        for doc_id, text in texts
    )
    assert not any(row.kept and row.base_failed for row in rows_by_doc.values())
    is_correct = [
        rows_by_doc[doc_id].kept == quality
        for doc_id, quality in table(corpus_dir, "labels", "doc_id", "quality")
        if quality is not None and not rows_by_doc[doc_id].base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_extracts_article_text_from_pages(spark, corpus_dir):
    expected = []
    for page_id, url, page_html in table(corpus_dir, "pages", "page_id", "url", "html"):
        article = (page_html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(
            filter(None, [" ".join(html.unescape(block).split()) for block in blocks])
        )
        expected.append((page_id, url, text, len(text)))
    assert rows_of(jobs.page_texts(spark, corpus_dir)) == Counter(expected)


def test_near_duplicates_match_all_pairs_comparison(spark, corpus_dir, texts):
    groups_df = jobs.near_duplicate_groups(spark, corpus_dir)
    assert rows_of(groups_df) == Counter(brute_force.near_duplicates(texts))
