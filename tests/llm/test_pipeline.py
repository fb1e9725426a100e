from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm.packing import assemble_sequences
from smeltery.storage import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_extra_columns,
    documents,
    get_new_result_labels,
    with_doc_ids,
    generate_text,
)
from tests.support import create_df

QUESTION = generate_text("question", 30)
CLEAN_DOCS = with_doc_ids(generate_text(seed, 80) for seed in range(40))
# Synthetic test data, including corrupted text and a fake credential.
ROWS = [
    *CLEAN_DOCS,
    CLEAN_DOCS[0],
    (None, generate_text("no id", 80)),
    (50, generate_text("long", 60_000)),
    (100, generate_text("junk", 80).replace(" ", "$$$ ")),
    *with_doc_ids(EDGE_CASE_TEXTS, 101),
    (200, CLEAN_DOCS[1][1] + " and more"),
    (300, f"{generate_text('exam', 80)}\n{QUESTION}"),
    (400, f"{generate_text('config', 80)} password = madeUp123"),
]


def write_tables(spark, folder, doc_rows, benchmark_rows):
    documents(spark, *doc_rows).withColumn("n_chars", length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, "item_id bigint, text string", *benchmark_rows).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS, [(1, QUESTION)])


def test_each_stage_drops_or_redacts_only_expected_rows(spark, folder, tmp_path):
    docs_df, affected_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert_keeps_extra_columns(output_df, docs_df)
        affected_ids[name], docs_df = (
            sorted(row.doc_id for row in docs_df.exceptAll(output_df).collect()),
            output_df,
        )
    assert affected_ids == {
        "quality": list(range(100, 101 + len(EDGE_CASE_TEXTS))),
        "near_duplicates": [0, 200],
        "decontamination": [300],
        "secrets": [400],
    }
    redacted_row = docs_df.filter("doc_id = 400").first()
    assert redacted_row.text.endswith(
        "password = [REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)


@pytest.fixture
def lost_tasks(spark, monkeypatch):
    """Simulate executor loss by failing each mapInArrow task once, after it yields its output."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_pipeline_packs_remaining_documents_despite_task_failures(
    spark, folder, tokenizer_path, lost_tasks
):
    existing_names = get_shared_folder(spark).names()
    expected_texts = {
        doc_id: text.replace("madeUp123", "[REDACTED]")
        for doc_id, text in [*ROWS[:43], ROWS[-1]]
    }
    encode = Tokenizer.from_file(tokenizer_path).encode
    chunks_df = corpus_pipeline.run(spark, folder)
    token_ids = defaultdict(list)
    token_counts_df = chunks_df.groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(encode(text).ids) + 1 for doc_id, text in expected_texts.items()
    }
    for chunk in chunks_df.orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert token_ids == {
        doc_id: [*encode(text).ids, 0] for doc_id, text in expected_texts.items()
    }
    sequences = assemble_sequences(chunks_df).collect()
    assert sum(row.n_tokens for row in sequences) == sum(map(len, token_ids.values()))
    assert get_new_result_labels(spark, existing_names) == ["packing"]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
