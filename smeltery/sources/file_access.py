"""List and read files inside Spark tasks using Arrow file systems."""

import posixpath
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

from smeltery.sources.patterns import FileFilter

Batches = Iterator[pa.RecordBatch]

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# After listing this many entries, a walk defers its remaining folders to other tasks.
_MAX_ENTRIES_PER_WALK = 1_000
_BYTES_PER_BATCH = 16 * 2**20


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    scheme = urlsplit(path).scheme
    if not scheme:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    uri = _ARROW_SCHEMES.get(scheme, scheme) + path[len(scheme) :]
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read an entire file. Storage errors fail the task, which Spark then retries."""
    with filesystem.open_input_file(path) as file:
        return file.read()


def walk_folders(root: str, choice: FileFilter, folders: Batches) -> Batches:
    """Yield matching files under each `relative_path`, plus deferred folders with a null size."""
    filesystem, base = open_storage(root)
    for batch in folders:
        for folder in batch["relative_path"].to_pylist():
            sizes = _walk(filesystem, base, folder, choice)
            columns = [
                pa.array(sizes.keys(), pa.string()),
                pa.array(sizes.values(), pa.int64()),
            ]
            yield pa.record_batch(columns, ["relative_path", "size_bytes"])


def read_contents(root: str, files: Batches) -> Batches:
    """Read each file and yield batches of `relative_path` and `content`."""
    filesystem, base = open_storage(root)
    for batch in files:
        paths, contents, buffered_bytes = [], [], 0
        for position, path in enumerate(batch["relative_path"].to_pylist(), start=1):
            paths.append(path)
            contents.append(read_bytes(filesystem, posixpath.join(base, path)))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or position == len(batch):
                yield pa.record_batch({"relative_path": paths, "content": contents})
                paths, contents, buffered_bytes = [], [], 0


def _walk(
    filesystem: fs.FileSystem, base: str, start: str, choice: FileFilter
) -> dict[str, int | None]:
    sizes = {}
    folders = deque([start])
    entry_count = 0
    while folders and entry_count < _MAX_ENTRIES_PER_WALK:
        folder = folders.popleft()
        for entry in filesystem.get_file_info(
            fs.FileSelector(posixpath.join(base, folder))
        ):
            path = posixpath.join(folder, entry.base_name)
            entry_count = entry_count + 1
            if entry.type == fs.FileType.Directory and choice.enters(path):
                folders.append(path)
            elif entry.is_file and choice.takes(path):
                sizes[path] = entry.size
    return sizes | dict.fromkeys(folders)
