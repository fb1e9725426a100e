"""Message sources: a topic on a Kafka-compatible broker, or files containing its messages."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from smeltery.errors import SourceError
from smeltery.functions.names import sql_string_literal
from smeltery.functions.schemas import EXISTS_DEFAULT_KEY
from smeltery.sources.files import FileSource

MESSAGE_SCHEMA = """
    msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint,
    msg_timestamp timestamp, timestamp_type int
"""
# The columns that identify a message within its topic.
MESSAGE_KEY = ("msg_partition", "msg_offset")

# Maps the columns of Spark's Kafka source to their names in this library.
_BROKER_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}
MESSAGE_COLUMNS = tuple(_BROKER_COLUMN_MAPPING.values())

_MISSING_BODY_SENTINEL = "no body column 6f1d0c52b7a94e38"
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def rename_broker_columns(messages_df: DataFrame) -> DataFrame:
    """Select the Kafka source columns and rename them to match `MESSAGE_SCHEMA`."""
    return messages_df.select(*_BROKER_COLUMN_MAPPING).toDF(*MESSAGE_COLUMNS)


@dataclass(frozen=True, kw_only=True)
class _Topic:
    """Base message source. New consumers begin at `start`; others resume from their checkpoint."""

    start: str = "earliest"

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise SourceError(
                f"a consumer starts at 'earliest' or 'latest', not {self.start!r}"
            )


@dataclass(frozen=True)
class MessageFiles(_Topic):
    """Parquet files matching `MESSAGE_SCHEMA`, with Kafka column names if `broker_names` is set.

    The read fails if a file has no body column, or contains a message with no partition, offset
    or timestamp. Files that expire before they are read are skipped.
    """

    path: str
    files_per_batch: int | None = None
    broker_names: bool = False

    @property
    def backlog_needs_skipping(self) -> bool:
        """Whether a new consumer must skip existing files, since file sources cannot seek."""
        return self.start == "latest"

    def read(self, spark: SparkSession) -> DataFrame:
        return self._checked(self._files({}).read(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self._checked(
            self._files({"ignoreMissingFiles": True, **rate_limit}).stream(spark)
        )

    def _files(self, options: Mapping[str, object]) -> FileSource:
        options = {"recursiveFileLookup": True, **options}
        schema = StructType()
        for name, schema_field in zip(
            self._names, StructType.fromDDL(MESSAGE_SCHEMA), strict=True
        ):
            if schema_field.name == "msg_value":
                # Null is a valid body, so use a sentinel default to detect a missing column.
                schema.add(
                    name,
                    "string",
                    metadata={
                        EXISTS_DEFAULT_KEY: sql_string_literal(_MISSING_BODY_SENTINEL)
                    },
                )
            else:
                schema.add(name, schema_field.dataType)
        return FileSource(self.path, "parquet", options, schema)

    @property
    def _names(self) -> tuple[str, ...]:
        return tuple(_BROKER_COLUMN_MAPPING) if self.broker_names else MESSAGE_COLUMNS

    def _checked(self, df: DataFrame) -> DataFrame:
        _, body_col, _, *metadata_cols, _ = self._names
        missing_error = raise_error(
            f"a file in {self.path} lacks one of {body_col}, {', '.join(metadata_cols)}"
        )
        has_metadata = reduce(and_, [col(name).isNotNull() for name in metadata_cols])
        value = when(col(body_col) == _MISSING_BODY_SENTINEL, missing_error).otherwise(
            col(body_col)
        )
        valid_df = df.filter(when(has_metadata, True).otherwise(missing_error))
        return valid_df.withColumn(body_col, value.cast("binary")).toDF(
            *MESSAGE_COLUMNS
        )


@dataclass(frozen=True)
class BrokerTopic(_Topic):
    """A single broker topic. Requires Spark's Kafka connector. Expired offsets are skipped.

    Setting `username` and `password` enables TLS and SASL PLAIN authentication. `options` are
    passed to the connector unchanged and, like the password, are excluded from the repr.
    """

    servers: str
    topic: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    messages_per_batch: int = 100_000_000
    backlog_needs_skipping: ClassVar[bool] = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if (self.username is None) != (self.password is None):
            raise SourceError("a login needs both a username and a password")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the broker still retains."""
        options = {**self.connector_options(), "startingOffsets": "earliest"}
        return rename_broker_columns(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.connector_options()
        return rename_broker_columns(spark.readStream.load(format="kafka", **options))

    def connector_options(self) -> dict[str, object]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.start,
            "failOnDataLoss": False,
            "maxOffsetsPerTrigger": self.messages_per_batch,
            # Split a skewed topic partition across several tasks.
            "maxRecordsPerPartition": 1_000_000,
            **(self._login_options() if self.username else {}),
            **self.options,
        }

    def _login_options(self) -> dict[str, str]:
        username, password = (
            json.dumps(str(value), ensure_ascii=False)
            for value in (self.username, self.password)
        )
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required username={username} password={password};",
        }


MessageSource = MessageFiles | BrokerTopic


def create_message_source(config: Mapping[str, Any]) -> MessageSource:
    """Create a source from `{"broker": {...}}` or `{"files": {...}}`, keyed by its field names."""
    source_classes = {"broker": BrokerTopic, "files": MessageFiles}
    if len(config) != 1 or not config.keys() <= source_classes.keys():
        raise SourceError(
            f"a message source is either broker or files, not {sorted(config)}"
        )
    [(source_type, settings)] = config.items()
    try:
        return source_classes[source_type](**settings)
    except TypeError as error:
        raise SourceError(f"{source_type}: {error}") from error
