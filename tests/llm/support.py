"""Helpers for building small test corpora."""

import random

from pyarrow import parquet
from pyspark.sql.functions import array, lit

from smeltery.storage import get_shared_folder
from tests.support import create_df

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "text_key other_doc_id match spans kept number score n_words secrets component_id start end "
    "label count language votes pool ids site nodes blocks more"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "\0", "1 2 3 !?", "x", "É😀  ß İ", "﻿a b"]


def documents(spark, *rows):
    """Create a (`doc_id`, `text`) DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(create_df(spark, "doc_id bigint, text string", *rows))


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def with_doc_ids(texts, start_id=0):
    return list(enumerate(texts, start_id))


def words(seed, count, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(
    seed, word_count, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vo", "nel")
):
    """Generate sentences of synthetic words with one to four syllables each."""
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    return " ".join(
        word + "." * (i % 11 == 10) for i, word in enumerate(generated_words)
    )


def table(folder, name, *columns):
    rows = parquet.read_table(
        f"{folder}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_keeps_extra_columns(result_df, source_df):
    assert result_df.columns == source_df.columns
    assert result_df.filter(
        array(*CLASHING_COLUMNS) != lit(["extra"] * len(CLASHING_COLUMNS))
    ).isEmpty()


def get_new_result_labels(spark, existing_names):
    """Return the sorted labels of results in the shared folder that are not in `existing_names`."""
    new_names = set(get_shared_folder(spark).names()) - set(existing_names)
    return sorted(name.rpartition("-")[0] for name in new_names)
