"""Built-in corpus jobs. Each takes `(spark, data_dir)` and processes full tables.

Inputs are read from `<data_dir>/<table>.parquet`: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). When
an operator returns texts, spans or token ids, its job reports digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from smeltery.errors import SourceError
from smeltery.jobs.inputs import read_raw
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.language import fit_language_filters, identify_languages
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.near_duplicates import find_near_duplicates
from smeltery.llm.packing import pack_documents
from smeltery.llm.quality import score_quality
from smeltery.llm.secrets import RULES, find_secrets
from smeltery.llm.site_style import extract_main_text
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is `held_out` from training."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One of four folds is `held_out` from training."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_toxicity(docs, read_raw(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, and which items they match."""
    contamination_df = find_contamination(
        read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 50-word passages against earlier documents.

    `kept_sha256` is the digest of the remaining words, joined by single spaces.
    """
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary licence, the matching passage and all detected licences."""
    return scan_licenses(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "license",
        "dice",
        get("findings", 0)["passage"].alias("passage"),
        array_join(sort_array("findings.license"), ",").alias("licenses"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in training sequences of up to 1,024 tokens."""
    return tokenize_and_pack(read_raw(spark, data_dir, "documents")).drop("ids")


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed document chunks with their token `ids` and a checksum of those ids.

    The tokenizer is loaded from the local folder `tokenizer_dir`, which defaults to the
    TOKENIZER_DIR environment variable.
    """
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SourceError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return pack_documents(
        docs, f"file:{os.path.abspath(folder)}/{TOKENIZER_FILE}"
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "rank",
        "ids",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of strong matches.

    A strong match uses the full match span, so an assignment starts at its keyword, not its value.
    Secrets are sorted by that start offset, then by rule order.
    """
    kinds = lit([rule.kind for rule in RULES])

    def to_sortable_entry(secret: Column) -> Column:
        start = when(secret["is_strong"], secret["match_start"]).otherwise(
            secret["start"]
        )
        return struct(
            start.alias("start"),
            array_position(kinds, secret["kind"]).alias("rule"),
            concat_ws(":", secret["kind"], start, secret["end"]).alias("spelled"),
        )

    def format_secrets(secrets: Column) -> Column:
        return array_join(
            sort_array(transform(secrets, to_sortable_entry))["spelled"], ","
        )

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret["kind"] == kind)).cast(
            "bigint"
        )

    strong_matches = F.filter("secrets", lambda secret: secret["is_strong"])
    return find_secrets(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        sha2(format_secrets(strong_matches), 256).alias("base_sha256"),
        format_secrets(col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality signals, filter decision and probability of being high quality."""
    return score_quality(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_raw(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_raw(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
