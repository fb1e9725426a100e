"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when, xxhash64

from smeltery.functions.names import column, unique_column_name
from smeltery.operators.expectations import RowCounter
from smeltery.operators.joins import bloom_filter_by_keys
from smeltery.storage import StoragePath, tidying, working_folder

# Composite key for joining results back to the right row, even when doc_id is not unique.
ROW_KEY = ("doc_id", "text_key")
# Spark settings applied during materialization. Neither affects the results.
_MATERIALIZE_CONF = {
    # The job's shuffle files are not reused, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size, since the JVM and Python hold several copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    return xxhash64(text_or_empty())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select("doc_id", text_key().alias("text_key"), "text")


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as compressed Parquet in the shared working folder and read them back.

    This truncates lineage, and the result survives executor loss.
    """
    return _store(rows, working_folder(rows.sparkSession, label))


def materialize_and_count(
    rows: DataFrame, label: str, condition: str | Column = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` in the same pass."""
    counter = RowCounter(rows, {"met": condition})
    return settle(counter.rows, label), counter.counts[0].passed_rows


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate results it materialized.

    Cleanup also runs on failure. Other DataFrames created by `compute` cannot be used
    afterwards. Calls may be nested.
    """
    folder = working_folder(spark, label)
    with tidying():
        return _store(compute(), folder)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns with null-safe equality, allowing skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A plain join would prevent this by reusing the partitioning of an upstream aggregation
    on the same keys.
    """
    aliases = {
        key: unique_column_name(f"other_{key}", rows.columns + other.columns)
        for key in keys
    }
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_by_doc_id(wanted: DataFrame, rows: DataFrame) -> DataFrame:
    """Join the narrow `wanted` to the wide `rows` on `doc_id`.

    A Bloom filter drops most unmatched `rows` before the shuffle.
    """
    return bloom_filter_by_keys(rows, wanted, ["doc_id"]).join(wanted, "doc_id")


def with_finding(
    docs: DataFrame, findings: DataFrame, finding_col: str
) -> tuple[DataFrame, str]:
    """Left join one column of `findings`, which must be unique by `ROW_KEY`, onto `docs`.

    Returns the DataFrame and the new column's name, chosen to avoid collisions with existing columns.
    """
    key_col = unique_column_name("text_key", docs.columns)
    output_col = unique_column_name(finding_col, docs.columns)
    lookup_df = findings.select(
        "doc_id", col("text_key").alias(key_col), col(finding_col).alias(output_col)
    )
    return (
        null_safe_join(
            docs.withColumn(key_col, text_key()), lookup_df, ["doc_id", key_col], "left"
        ).drop(key_col),
        output_col,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text`, updating any integer `n_chars` column in rows where the length changes."""
    updates = {"text": text}
    if (dtype := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        new_length = when(length(text) != length("text"), length(text).cast(dtype))
        updates["n_chars"] = coalesce(new_length, col("n_chars"))
    return docs.withColumns(updates)


def _store(rows: DataFrame, folder: StoragePath) -> DataFrame:
    spark = rows.sparkSession
    with _override_conf(spark, _MATERIALIZE_CONF):
        rows.write.parquet(str(folder), compression="zstd")
    return spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def _override_conf(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings.

    Only settings changed by this call are restored, so concurrent threads do not leak overrides.
    """
    previous = {
        name: current
        for name in wanted
        if (current := spark.conf.get(name)) != wanted[name]
    }
    try:
        for name in previous:
            spark.conf.set(name, wanted[name])
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)
