"""Parquet tables that support exactly-once streaming appends and repairs by batch jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, pmod, some, xxhash64
from pyspark.sql.types import StructType

from smeltery.catalog import Namespace
from smeltery.errors import WriteRejectedError
from smeltery.functions.names import quote, sql_string_literal
from smeltery.functions.schemas import merge_schemas
from smeltery.journal import Journal
from smeltery.operators.joins import bloom_filter_by_keys
from smeltery.storage import StoragePath, cached, materialize, tidying

RESET_ALLOWED_PROPERTY = "pipelines.reset.allowed"

_GENERATION_PREFIX = "generation-"
_COMPACTED = "compacted"


@dataclass(frozen=True)
class StreamTable:
    """A catalog table whose rows are uniquely identified by the non-null `key` columns.

    The data and the stream's checkpoint share one generation directory. A full refresh switches to
    a new generation, which resets both atomically without deleting either.
    """

    namespace: Namespace
    name: str
    key: Sequence[str]
    partition_by: str | None = None
    comment: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder(self) -> StoragePath:
        """The directory of the current generation."""
        return self._generation(0)

    @property
    def progress(self) -> StoragePath:
        return self.folder / "progress"

    def read(self) -> DataFrame:
        self._finish_compaction()
        self.namespace.spark.catalog.refreshTable(self._qualified)
        return self.namespace.read(self.name)

    def stored_properties(self) -> dict[str, str]:
        return dict(
            self.namespace.spark.sql(f"SHOW TBLPROPERTIES {self._qualified}").collect()
        )

    def prepare(self, schema: StructType) -> None:
        """Create the table, or evolve its schema by adding missing columns and nested fields.

        Existing rows are not rewritten and return null for the new fields.
        """
        if not self.namespace.has(self.name):
            saved_records = self._saved_properties.get(
                self._saved_properties.last_number()
            )
            self._register(
                schema,
                saved_records[0]["properties"] if saved_records else self.properties,
            )
            self._finish_compaction()
            return
        self._check_ownership()
        existing_schema = self.read().schema
        if (merged_schema := merge_schemas(existing_schema, schema)) != existing_schema:
            # ALTER TABLE cannot add a nested field to a Parquet table.
            self._register(merged_schema, self._unregister())

    def append(self, df: DataFrame, is_replay: bool) -> None:
        """Append a batch, deduplicating against existing rows only on replay."""
        if is_replay:
            self.append_missing(df, is_replay)
        else:
            self._insert(df)

    def append_missing(self, df: DataFrame, is_replay: bool) -> None:
        """Append rows with new keys, writing roughly one file per task and partition.

        Scans only the affected partitions and shuffles only existing keys that pass a Bloom filter.
        """
        if is_replay:
            self._recover_partitions()
        df.sparkSession.catalog.refreshTable(self._qualified)
        existing_df = df.sparkSession.table(self._qualified)
        with cached(df.to(existing_df.schema)) as new_df:
            if self._rows_folder.has_entries():
                if self.partition_by:
                    existing_df = existing_df.filter(
                        _build_partition_filter(new_df, self.partition_by)
                    )
                candidates_df = bloom_filter_by_keys(existing_df, new_df, self.key)
                new_df = new_df.join(candidates_df, list(self.key), "left_anti")
            if self.partition_by:
                new_df = new_df.repartitionByRange(self.partition_by, *self.key)
            self._insert(new_df)

    def file_sizes(self, partition_filter: Column | str = "true") -> DataFrame:
        """Return the file count (`files`) and size (`stored_bytes`) of each matching partition."""
        df = self.read().filter(partition_filter)
        files_df = df.select(
            self.partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        aggregations = [
            count("*").alias("files"),
            F.sum("file_size").alias("stored_bytes"),
        ]
        return files_df.distinct().groupBy(self.partition_by).agg(*aggregations)

    def compact(
        self, partition_filter: Column | str, target_file_bytes: int = 256 * 2**20
    ) -> None:
        """Compact small files in the matching partitions. Call this between streaming runs.

        The rows and the checkpoint are unchanged. New files are fully written before old ones are
        moved out, and an interrupted swap is completed by the next read or run.
        """
        # Merged files take up less space, so a second pass may reduce the file count further.
        if self._compact_once(partition_filter, target_file_bytes):
            self._compact_once(partition_filter, target_file_bytes)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.prepare(df.schema)
        writer = df.to(self.read().schema).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(str(self._rows_folder), "overwrite", [self.partition_by])
        self._recover_partitions()

    def full_refresh(self) -> None:
        """Empty the table and reset its checkpoint so the next run starts from scratch.

        Raises `WriteRejectedError` without making changes if the table property disallows resets.
        """
        self._check_ownership()
        if (
            self.stored_properties().get(RESET_ALLOWED_PROPERTY, "true").lower()
            != "true"
        ):
            raise WriteRejectedError(
                f"{self.name} may not be reset: its {RESET_ALLOWED_PROPERTY} is not true"
            )
        schema = self.read().schema
        properties = self._unregister()
        self._generation(1).make_folder()
        self._register(schema, properties)

    @tidying()
    def _compact_once(
        self, partition_filter: Column | str, target_file_bytes: int
    ) -> bool:
        target_file_count = ceil(col("stored_bytes") / target_file_bytes)
        sizes_df = self.file_sizes(partition_filter).filter(
            col("files") >= 2 * target_file_count
        )
        plan_df = materialize(
            sizes_df.select(self.partition_by, target_file_count).toDF("_of", "_n"),
            "plan",
        )
        if not (total_files := plan_df.agg(F.sum("_n")).first()[0]):
            return False
        df = self.read().filter(partition_filter)
        temp_dir = self.folder.unique_child("compacting")
        joined_df = df.join(plan_df, col(self.partition_by).eqNullSafe(col("_of")))
        repartitioned_df = joined_df.repartition(
            total_files, self.partition_by, pmod(xxhash64(*self.key), "_n")
        )
        repartitioned_df.drop(*plan_df.columns).write.parquet(
            str(temp_dir), partitionBy=self.partition_by
        )
        temp_dir.move_to(self.folder / _COMPACTED)
        self._finish_compaction()
        return True

    def _finish_compaction(self) -> None:
        compacted_dir = self.folder / _COMPACTED
        if compacted_dir.exists():
            data_dir = self._rows_folder
            backup_dir = self.folder.unique_child("replaced")
            for name in compacted_dir.names():
                if name.startswith(f"{self.partition_by}="):
                    if (data_dir / name).exists():
                        (data_dir / name).move_to(backup_dir / name)
                    (compacted_dir / name).move_to(data_dir / name)
            compacted_dir.move_to(backup_dir / _COMPACTED)

    @property
    def _saved_properties(self) -> Journal:
        journal_dir = self.namespace.location / self.name / "properties"
        return Journal(journal_dir, "properties map<string, string>")

    @property
    def _qualified(self) -> str:
        return self.namespace.qualify(self.name)

    @property
    def _rows_folder(self) -> StoragePath:
        return self.folder / "rows"

    def _generation(self, offset: int) -> StoragePath:
        root = self.namespace.location / self.name
        names = [name for name in root.names() if name.startswith(_GENERATION_PREFIX)]
        current = max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in names), default=1
        )
        return root / f"{_GENERATION_PREFIX}{current + offset}"

    def _check_ownership(self) -> None:
        if not self._rows_folder.exists():
            raise WriteRejectedError(
                f"{self.name} is not a table that a stream of this library made"
            )

    def _register(self, schema: StructType, properties: Mapping[str, str]) -> None:
        data_dir = self._rows_folder
        data_dir.make_folder()
        clauses = [f"USING parquet LOCATION {sql_string_literal(data_dir)}"]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({quote(self.partition_by)})")
        if self.comment:
            clauses.append(f"COMMENT {sql_string_literal(self.comment)}")
        if properties:
            pairs = (
                f"{sql_string_literal(name)} = {sql_string_literal(value)}"
                for name, value in properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        columns = schema.toNullable().toDDL()
        self.namespace.spark.sql(
            f"CREATE TABLE {self._qualified} ({columns}) {' '.join(clauses)}"
        )
        if data_dir.has_entries():
            self._recover_partitions()

    def _unregister(self) -> dict[str, str]:
        """Drop the external table from the catalog, keeping its files, and return its properties.

        Properties are saved first so that reset protection survives a crash before re-registration.
        """
        properties = self.stored_properties()
        self._saved_properties.add_next(lambda _: [{"properties": properties}])
        self.namespace.spark.sql(f"DROP TABLE {self._qualified}")
        return properties

    def _recover_partitions(self) -> None:
        if self.partition_by:
            self.namespace.spark.catalog.recoverPartitions(self._qualified)

    def _insert(self, df: DataFrame) -> None:
        df.to(df.sparkSession.table(self._qualified).schema).write.insertInto(
            self._qualified
        )


def _build_partition_filter(df: DataFrame, partition_column: str) -> Column:
    """Build a predicate for the partitions in `df`, using literals to enable partition pruning."""
    partition = col(partition_column)
    values, has_null = df.agg(collect_set(partition), some(partition.isNull())).first()
    return partition.isin(values) | (partition.isNull() & bool(has_null))
