"""Build small report DataFrames that summarize a large table or a run."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def record(fields: Mapping[str, Column]) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def aggregate_to_rows(
    df: DataFrame, aggregates: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Evaluate all aggregates in one pass and return one row per mapping."""
    return df.agg(array(*map(record, aggregates)).alias("lines")).select(
        inline("lines")
    )


def create_report(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from precomputed metrics, using Arrow to avoid a Python worker job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame as a placeholder for a stream when only its schema is needed."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
