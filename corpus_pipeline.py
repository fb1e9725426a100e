"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the columns of `docs`.
See each operator's docstring for edge cases. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.jobs.inputs import read_raw
from smeltery.llm.decontamination import decontaminate
from smeltery.llm.frames import materialize_with_cleanup
from smeltery.llm.jobs import tokenize_and_pack
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.quality import filter_by_quality
from smeltery.llm.secrets import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest `doc_id`."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return decontaminate(docs, read_raw(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a sequence.

    `smeltery.llm.packing.assemble_sequences` combines the chunks into padded rows for training.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder.

    Once a stage has written its output, its temporary files and the previous output are deleted.
    The folder holds at most three copies of the corpus, and only the packed chunks at the end.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_raw(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
