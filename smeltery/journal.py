"""Append-only metadata store for run logs, model versions, load outcomes and per-batch counts."""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from smeltery.storage import StoragePath

Record = dict[str, Any]

_PREFIX, _SUFFIX = "entry-", ".json"


@dataclass(frozen=True)
class Journal:
    """A folder of JSON Lines files, one per entry, that Spark reads as one table.

    Entries are written atomically and are immutable. Entry names are unique, so writes are
    idempotent when work is retried after a failure.
    """

    folder: StoragePath
    schema: str

    def names(self) -> list[str]:
        return [
            name.removeprefix(_PREFIX).removesuffix(_SUFFIX)
            for name in self.folder.names()
            if name.startswith(_PREFIX)
        ]

    def last_number(self) -> int:
        """Return the last sequence number assigned by `add_next`, or 0 if there is none.

        Numbers are contiguous, so an exponential search avoids listing a stream's whole history.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda n: not self._file(n).exists()
        )

    def get(self, name: str | int) -> list[Record]:
        """Return an entry's records, or an empty list if the entry does not exist."""
        file = self._file(name)
        return (
            [json.loads(line) for line in file.read_text().splitlines()]
            if file.exists()
            else []
        )

    def add(self, name: str | int, records: Sequence[Record]) -> bool:
        """Write an entry unless the name already exists. Return whether it was written."""
        lines = (
            json.dumps(record, default=lambda value: value.isoformat())
            for record in records
        )
        return self._file(name).publish_text("\n".join(lines))

    def add_next(self, build_records: Callable[[int], Sequence[Record]]) -> int:
        """Write an entry under the next sequence number, starting at 1, and return that number."""
        number = self.last_number() + 1
        while not self.add(number, build_records(number)):
            if not self._file(number).exists():
                raise OSError(f"could not write {self._file(number)}")
            number += 1
        return number

    def read(self) -> DataFrame:
        """Read the records of all entries into a DataFrame."""
        self.folder.make_folder()
        return self.folder.spark.read.schema(self.schema).json(
            str(self.folder), mode="FAILFAST"
        )

    def _file(self, name: str | int) -> StoragePath:
        return self.folder / f"{_PREFIX}{name}{_SUFFIX}"
