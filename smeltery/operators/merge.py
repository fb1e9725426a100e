"""Incrementally merge deliveries into a table stored as plain Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.catalog import Namespace
from smeltery.errors import SourceError, WriteRejectedError
from smeltery.functions.names import quote
from smeltery.functions.schemas import parse_schema
from smeltery.journal import Journal, Record
from smeltery.storage import StoragePath


@dataclass(frozen=True)
class MergeTarget:
    """A merge-on-read table holding the result of applying `combine` to all deliveries.

    A merge writes only its own delivery, reduced by `combine`, as a delta, so its cost does not
    depend on the table size. Reads combine the deltas, and `compact` rewrites them as one.
    `combine` must therefore give the same result however its input was previously combined.

    Each change writes a new folder and then commits a manifest listing the current deltas.
    Uncommitted changes are invisible, and a committed delivery is not applied again.
    """

    namespace: Namespace
    name: str
    combine: Callable[[DataFrame], DataFrame]

    @property
    def folder(self) -> StoragePath:
        return self.namespace.location / self.name

    def exists(self) -> bool:
        return self._receipts.last_number() > 0

    def merge(self, df: DataFrame, delivery_id: str, batch_id: int = 0) -> bool:
        """Merge a delivery idempotently, returning False if it was already applied.

        A delivery may arrive in batches with increasing IDs, such as streaming micro-batches.
        """
        version = self._receipts.last_number()
        manifest = (
            self._receipts.get(version)[0] if version else {"deltas": [], "applied": {}}
        )
        if batch_id <= manifest["applied"].get(delivery_id, -1):
            return False
        delta_df = self.combine(df)
        schema = (
            parse_schema(manifest["schema"])
            if version
            else delta_df.schema.toNullable()
        )
        if sorted(delta_df.columns) != sorted(schema.names):
            raise WriteRejectedError(
                f"{delivery_id} does not have the columns of {self.name}"
            )
        deltas = [*manifest["deltas"], self._write(delta_df.to(schema))]
        applied = {**manifest["applied"], delivery_id: batch_id}
        self._commit(
            version + 1, {"schema": schema.json(), "deltas": deltas, "applied": applied}
        )
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        return self._read(self._last_receipt()[1])

    def compact(self) -> None:
        """Compact all deltas into one and expose it to SQL users as the catalog view `name`."""
        version, manifest = self._last_receipt()
        if len(manifest["deltas"]) > 1:
            manifest = {**manifest, "deltas": [self._write(self._read(manifest))]}
            self._commit(version + 1, manifest)
        path = quote(str(self.folder / manifest["deltas"][0]))
        view = self.namespace.qualify(self.name)
        self.namespace.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{path}"
        )

    def superseded_folders(self) -> list[str]:
        """List the delta folders superseded by compaction, for cleanup."""
        version, manifest = self._last_receipt()
        previous_deltas = (
            self._receipts.get(v)[0]["deltas"] for v in range(1, version)
        )
        superseded = set().union(*previous_deltas) - set(manifest["deltas"])
        return [f"{self.folder}/{name}" for name in sorted(superseded)]

    @property
    def _receipts(self) -> Journal:
        schema = "schema string, deltas array<string>, applied map<string, bigint>"
        return Journal(self.folder / "receipts", schema)

    def _last_receipt(self) -> tuple[int, Record]:
        if not (version := self._receipts.last_number()):
            raise SourceError(f"nothing has been merged into {self.name} yet")
        return version, self._receipts.get(version)[0]

    def _commit(self, version: int, manifest: Record) -> None:
        if not self._receipts.add(version, [manifest]):
            raise WriteRejectedError(f"another change of {self.name} finished first")

    def _write(self, df: DataFrame) -> str:
        delta_path = self.folder.unique_child("delta")
        df.write.parquet(str(delta_path))
        return delta_path.name

    def _read(self, manifest: Record) -> DataFrame:
        schema = parse_schema(manifest["schema"])
        folder = str(self.folder)
        paths = [f"{folder}/{name}" for name in manifest["deltas"]]
        df = self.namespace.spark.read.schema(schema).parquet(*paths)
        return df if len(paths) == 1 else self.combine(df).to(schema)
