"""List and read the files in an upload folder from within Spark tasks.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def list_entries(
    batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """List each `file_path` folder non-recursively. Missing folders are treated as empty."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        for folder in batch["file_path"].to_pylist():
            selector = fs.FileSelector(
                posixpath.join(base_path, folder), allow_not_found=True
            )
            entries = [
                {
                    "file_path": posixpath.join(folder, entry.base_name),
                    "modified_at": entry.mtime_ns and entry.mtime_ns // 1000,
                    "size_bytes": entry.size,
                    "is_folder": not entry.is_file,
                }
                for entry in filesystem.get_file_info(selector)
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def read_pieces(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the complete lines that start in each byte range. A full range reads the whole file."""
    filesystem_cache = {}
    for batch in batches:
        for chunk in batch.to_pylist():
            if chunk["root"] not in filesystem_cache:
                filesystem_cache[chunk["root"]] = fs.FileSystem.from_uri(chunk["root"])
            filesystem, base_path = filesystem_cache[chunk["root"]]
            path = posixpath.join(base_path, chunk["file_path"])
            with io.BufferedReader(filesystem.open_input_file(path)) as file:
                if chunk["start"]:
                    file.seek(chunk["start"] - 1)
                    file.readline()
                content = file.read(max(chunk["end"] - file.tell(), 0))
                if content and not content.endswith(b"\n"):
                    content += file.readline()
            yield pa.RecordBatch.from_pylist([dict(chunk, content=content)], schema)
