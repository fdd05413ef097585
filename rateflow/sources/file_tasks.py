"""Executor-side file operations that process a partition one Arrow batch at a time.

This module is pickled by value for the executors, so it must not import the rest of the library.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEED_FOLDER = re.compile(r"0|-?[1-9][0-9]*")
_LISTING_SCHEMA = pa.schema(
    [
        ("feed_id", pa.int64()),
        ("path", pa.string()),
        ("last_modified", pa.timestamp("us")),
    ]
)
_NAMES_PER_BATCH = 10_000
# Suffix of temporary files that are still being written or were left behind by a failed task.
_TEMP_FILE_MARKER = ".rateflow-draft"

Batches = Iterable[pa.RecordBatch]


def is_mounted(uri: str) -> bool:
    """Return whether the URI is on a local or mounted filesystem, where modification times can be set."""
    return uri.startswith("file:")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _feed_file_path(base_path: str, feed_id: int, path: str) -> str:
    if any(part in ("", ".", "..") for part in path.split("/")):
        raise ValueError(f"{path!r} is not a file inside the folder of feed {feed_id}.")
    return f"{base_path}/{feed_id}/{path}"


def _read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None


def _iter_entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool = False
) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Mounted directories are scanned lazily; others are loaded one level at a time."""
    if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(folder):
        entries = (filesystem.get_file_info(entry.path) for entry in os.scandir(folder))
    else:
        entries = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    for entry in entries:
        yield entry
        if recursive and entry.type == fs.FileType.Directory:
            yield from _iter_entries(filesystem, entry.path, recursive)


def list_feeds(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the IDs of all feeds that have a directory, once per input batch."""
    filesystem, base_path = resolve_filesystem(root)
    for _ in batches:
        names = (
            entry.base_name
            for entry in _iter_entries(filesystem, base_path)
            if entry.type == fs.FileType.Directory
        )
        for feed_ids in batched(
            (int(name) for name in names if _FEED_FOLDER.fullmatch(name)),
            _NAMES_PER_BATCH,
        ):
            yield pa.record_batch({"feed_id": pa.array(feed_ids, pa.int64())})


def list_files(
    root: str, recursive: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the relative paths and modification times of each input feed's files."""
    filesystem, base_path = resolve_filesystem(root)
    files = (
        (
            feed_id,
            entry.path.removeprefix(f"{base_path}/{feed_id}/"),
            entry.mtime_ns // 1000,
        )
        for batch in batches
        for feed_id in batch["feed_id"].to_pylist()
        for entry in _iter_entries(filesystem, f"{base_path}/{feed_id}", recursive)
        if entry.is_file and not entry.path.endswith(_TEMP_FILE_MARKER)
    )
    for chunk in batched(files, _NAMES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_LISTING_SCHEMA)


def read_files(
    root: str, batches: Batches, files_per_batch: int = 256
) -> Iterator[pa.RecordBatch]:
    """Append a ``content`` column with each file's bytes, or null if the file is missing or access is denied."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for start in range(0, len(batch), files_per_batch):
            chunk = batch.slice(start, files_per_batch)
            file_keys = zip(chunk["feed_id"].to_pylist(), chunk["path"].to_pylist())
            contents = [
                _read(filesystem, _feed_file_path(base_path, feed_id, path))
                for feed_id, path in file_keys
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def write_files(root: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it into place, so that task retries are idempotent."""
    filesystem, base_path = resolve_filesystem(root)
    can_set_mtime = is_mounted(root)
    created_folders: set[str] = set()
    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("feed_id", "path", "content")]
        for feed_id, path, content, mtime_us in zip(
            *columns, batch["last_modified"].cast(pa.int64()).to_pylist()
        ):
            target = _feed_file_path(base_path, feed_id, path)
            if content is None:
                raise ValueError(f"The content for {target} is missing.")
            # If the modification time can't be set, rewriting identical content would make the file look new.
            if not can_set_mtime and _read(filesystem, target) == content:
                continue
            folder = posixpath.dirname(target)
            if folder not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            temp_path = f"{folder}/.{uuid4().hex}{_TEMP_FILE_MARKER}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            if can_set_mtime:
                os.utime(temp_path, ns=(mtime_us * 1000, mtime_us * 1000))
            filesystem.move(temp_path, target)
        yield pa.record_batch({"files": pa.array([len(batch)], pa.int64())})
