"""List directories and read whole files on executors, using any file system Arrow supports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from posixpath import join

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = "path string, is_folder boolean"
FILE_SCHEMA = "path string, content binary"
BATCH_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]


def make_directory_lister(root_uri: str) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that lists each root-relative directory ``path``."""

    def list_entries(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for directory in _iter_paths(batches):
            if entries := file_system.get_file_info(
                fs.FileSelector(join(root, directory))
            ):
                paths = [join(directory, entry.base_name) for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"path": paths, "is_folder": is_folder})

    return list_entries


def make_file_reader(root_uri: str) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that adds the ``content`` of each root-relative ``path``."""

    def read_files(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        buffer, buffered_bytes = [], 0
        for path in _iter_paths(batches):
            with file_system.open_input_file(join(root, path)) as file:
                buffer.append({"path": path, "content": file.read()})
            buffered_bytes += len(buffer[-1]["content"]) + len(path)
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return read_files


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())
